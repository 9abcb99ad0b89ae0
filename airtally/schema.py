"""Schema and constants for the top-up log: fields, order stages and the success code."""

from enum import Enum

# JSON keys of a log record, spelled as the top-up service writes them. All values are strings.
LOG_FIELDS = (
    "bussinessRst",
    "channelCode",
    "chargefee",
    "clientIp",
    "endReqTime",
    "gateway_id",
    "idType",
    "interFacRst",
    "logOutTime",
    "orderId",
    "payPhoneNo",
    "phoneno",
    "prodCnt",
    "provinceCode",
    "rateoperateid",
    "receiveNotifyTime",
    "requestId",
    "resultTime",
    "retMsg",
    "serverIp",
    "serverPort",
    "serviceName",
    "shouldfee",
    "srcChannel",
    "startReqTime",
    "sysId",
)

# A decoded record has one column per field, named in lower case.
RECORD_COLUMNS = tuple(field.lower() for field in LOG_FIELDS)
RECORD_SCHEMA = ", ".join(f"{column} string" for column in RECORD_COLUMNS)

SUCCESS_CODE = "0000"
OTHER_STAGE = "other"
UNKNOWN_PROVINCE = ""
ALL_VALUES = "*"


class Stage(Enum):
    """The five stages of an order, each with its sequence number and ``serviceName`` value."""

    CREATION = (1, "makeNewOrder")
    PAY_REQUEST = (2, "sendPayReq")
    PAYMENT = (3, "payNotifyReq")
    REQUEST = (4, "sendRechargeReq")
    NOTIFICATION = (5, "reChargeNotifyReq")

    def __init__(self, number: int, service: str):
        self.number = number
        self.service = service
