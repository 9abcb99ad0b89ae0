WITH entries AS (
    SELECT file_name, line_no, stage, entry.key, arg_max(entry.type, entry.id) AS type
    FROM (FROM lines WHERE readable), json_each(text) AS entry
    GROUP BY ALL
)
SELECT
    stage,
    key AS field_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(type)
        ELSE 'number'
    END AS json_type,
    count(*) AS line_count,
    key IN (
        'bussinessRst', 'channelCode', 'chargefee', 'clientIp', 'endReqTime', 'gateway_id',
        'idType', 'interFacRst', 'logOutTime', 'orderId', 'payPhoneNo', 'phoneno',
        'prodCnt', 'provinceCode', 'rateoperateid', 'receiveNotifyTime', 'requestId', 'resultTime',
        'retMsg', 'serverIp', 'serverPort', 'serviceName', 'shouldfee', 'srcChannel',
        'startReqTime', 'sysId'
    ) AS is_declared,
    min(file_name) AS first_file
FROM entries
GROUP BY ALL
