-- The terms that all statements share. Records come from three sources: the archive of decoded
-- records, the lines of the log files, and the messages of the topics.
WITH provinces AS (
    SELECT words[1] AS province_code, arg_max(words[2], line_no) AS province
    FROM (SELECT line_no, regexp_extract_all(line_text, '[^ \t]+') AS words FROM province_lines)
    WHERE len(words) >= 2
    GROUP BY 1
),
stages (stage_no, stage) AS (
    VALUES (1, 'makeNewOrder'), (2, 'sendPayReq'), (3, 'payNotifyReq'),
        (4, 'sendRechargeReq'), (5, 'reChargeNotifyReq')
),
texts AS NOT MATERIALIZED (
    SELECT *, CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END AS readable
    FROM (
        SELECT 'files' AS source, file_name, line_no, line_text AS text FROM log_lines
        UNION ALL BY NAME
        SELECT 'topics' AS source, topic, partition_no, msg_offset, sent_at, msg_value AS text
        FROM topic_messages
    )
),
decoded AS NOT MATERIALIZED (
    SELECT
        * EXCLUDE (fields),
        fields['bussinessRst'] AS bussinessrst,
        fields['channelCode'] AS channelcode,
        fields['chargefee'] AS chargefee,
        fields['clientIp'] AS clientip,
        fields['endReqTime'] AS endreqtime,
        fields['gateway_id'] AS gateway_id,
        fields['idType'] AS idtype,
        fields['interFacRst'] AS interfacrst,
        fields['logOutTime'] AS logouttime,
        fields['orderId'] AS orderid,
        fields['payPhoneNo'] AS payphoneno,
        fields['phoneno'] AS phoneno,
        fields['prodCnt'] AS prodcnt,
        fields['provinceCode'] AS provincecode,
        fields['rateoperateid'] AS rateoperateid,
        fields['receiveNotifyTime'] AS receivenotifytime,
        fields['requestId'] AS requestid,
        fields['resultTime'] AS resulttime,
        fields['retMsg'] AS retmsg,
        fields['serverIp'] AS serverip,
        fields['serverPort'] AS serverport,
        fields['serviceName'] AS servicename,
        fields['shouldfee'] AS shouldfee,
        fields['srcChannel'] AS srcchannel,
        fields['startReqTime'] AS startreqtime,
        fields['sysId'] AS sysid
    FROM (
        SELECT *, (
            SELECT map(list(key), list(last_value))
            FROM (
                SELECT key, arg_max_null(value ->> '$', id) AS last_value
                FROM json_each(if(readable, text, '{}'))
                GROUP BY key
            )
        ) AS fields
        FROM texts
    )
    UNION ALL BY NAME
    SELECT 'archive' AS source, true AS readable, * FROM recharge_records
),
typed AS NOT MATERIALIZED (
    SELECT
        decoded.*,
        stage_no,
        coalesce(stage, 'other') AS stage,
        coalesce(province, '') AS province,
        bussinessrst IS NOT DISTINCT FROM '0000' AS is_success,
        if(stage_no = 4, endreqtime, receivenotifytime) AS end_time,
        CASE WHEN regexp_matches(requestid, '^[0-9]{17}') AND requestid NOT LIKE '0000%'
            THEN try_strptime(left(requestid, 17), '%Y%m%d%H%M%S%g') END AS start_ts,
        CASE WHEN regexp_matches(end_time, '^[0-9]{17}') AND end_time NOT LIKE '0000%'
            THEN try_strptime(left(end_time, 17), '%Y%m%d%H%M%S%g') END AS end_ts,
        CASE WHEN regexp_matches(logouttime, '^[0-9]{17}') AND logouttime NOT LIKE '0000%'
            THEN try_strptime(left(logouttime, 17), '%Y%m%d%H%M%S%g') END AS logged_at,
        CASE WHEN regexp_matches(startreqtime, '^[0-9]{17}') AND startreqtime NOT LIKE '0000%'
            THEN try_strptime(left(startreqtime, 17), '%Y%m%d%H%M%S%g') END AS called_at,
        CASE WHEN regexp_full_match(chargefee, ' *[+-]?[0-9]{1,16}([.][0-9]{1,2})? *')
            THEN try_cast(trim(chargefee) AS DECIMAL(18, 2)) END AS fee,
        CASE WHEN regexp_full_match(shouldfee, ' *[+-]?[0-9]{1,16}([.][0-9]{1,2})? *')
            THEN try_cast(trim(shouldfee) AS DECIMAL(18, 2)) END AS payable,
        strftime(start_ts, '%Y%m%d') AS day,
        strftime(start_ts, '%Y%m%d%H') AS hour,
        strftime(start_ts, '%Y%m%d%H%M') AS minute,
        if(is_success, fee, 0) AS amount,
        if(is_success, epoch_ms(end_ts) - epoch_ms(start_ts), 0) AS latency_ms,
        CASE
            WHEN NOT readable THEN 'unreadable'
            WHEN start_ts IS NULL THEN 'bad_start'
            WHEN end_ts IS NULL THEN 'bad_end'
            WHEN is_success AND fee IS NULL THEN 'bad_fee'
        END AS defect
    FROM decoded
    LEFT JOIN stages ON lower(servicename) = lower(stage) AND strlen(servicename) = strlen(stage)
    LEFT JOIN provinces ON provincecode = province_code
),
records AS NOT MATERIALIZED (FROM typed WHERE source = 'archive'),
lines AS NOT MATERIALIZED (FROM typed WHERE source = 'files'),
messages AS NOT MATERIALIZED (FROM typed WHERE source = 'topics'),
requests AS (FROM records WHERE stage_no = 4 AND defect IS NULL),
notifications AS (FROM records WHERE stage_no = 5 AND defect IS NULL),
topups AS (FROM notifications WHERE is_success),
order_records AS (SELECT orderid AS order_id, * FROM records WHERE orderid <> '' AND stage_no > 0),
payment_edges AS (
    SELECT DISTINCT phoneno, payphoneno
    FROM records
    WHERE stage_no = 3 AND is_success AND phoneno <> '' AND payphoneno NOT IN ('', phoneno)
),
province_hours AS (
    SELECT
        hour,
        date_trunc('hour', start_ts) AS hour_start,
        province,
        count(*) AS total_orders,
        count(*) FILTER (NOT is_success) AS failed_orders
    FROM notifications
    GROUP BY ALL
),
live_notifications AS (FROM messages WHERE stage_no = 5 AND defect IS NULL)
