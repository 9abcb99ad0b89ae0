SELECT
    bussinessrst,
    channelcode,
    chargefee,
    clientip,
    endreqtime,
    gateway_id,
    idtype,
    interfacrst,
    logouttime,
    orderid,
    payphoneno,
    phoneno,
    prodcnt,
    provincecode,
    rateoperateid,
    receivenotifytime,
    requestid,
    resulttime,
    retmsg,
    serverip,
    serverport,
    servicename,
    shouldfee,
    srcchannel,
    startreqtime,
    sysid
FROM lines
WHERE readable
