SELECT
    stage,
    field_name,
    count(*) AS records,
    count(*) - count(value) AS null_values,
    count(*) FILTER (value = '') AS empty_values,
    count(DISTINCT value) AS distinct_values,
    max(length(value))::INTEGER AS max_length
FROM records
UNPIVOT INCLUDE NULLS (value FOR field_name IN (
    bussinessrst, channelcode, chargefee, clientip, endreqtime, gateway_id, idtype,
    interfacrst, logouttime, orderid, payphoneno, phoneno, prodcnt, provincecode,
    rateoperateid, receivenotifytime, requestid, resulttime, retmsg, serverip, serverport,
    servicename, shouldfee, srcchannel, startreqtime, sysid
))
GROUP BY ALL
