"""Schema of the ad event log.

The raw log carries 85 comma-separated fields per line in a fixed order;
field ``i`` becomes column ``i`` of the typed table.  Missing strings are
stored as ``''`` and unparseable numbers as zero, but every operator also
accepts NULLs written by other producers.
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

# The 85 log fields in their positional order, with their stored types.
LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "string"),
    ("advertisersid", "int"),
    ("adorderid", "int"),
    ("adcreativeid", "int"),
    ("adplatformproviderid", "int"),
    ("sdkversion", "string"),
    ("adplatformkey", "string"),
    ("putinmodeltype", "int"),
    ("requestmode", "int"),
    ("adprice", "double"),
    ("adppprice", "double"),
    ("requestdate", "string"),
    ("ip", "string"),
    ("appid", "string"),
    ("appname", "string"),
    ("uuid", "string"),
    ("device", "string"),
    ("client", "int"),
    ("osversion", "string"),
    ("density", "string"),
    ("pw", "int"),
    ("ph", "int"),
    ("long", "string"),
    ("lat", "string"),
    ("provincename", "string"),
    ("cityname", "string"),
    ("ispid", "int"),
    ("ispname", "string"),
    ("networkmannerid", "int"),
    ("networkmannername", "string"),
    ("iseffective", "int"),
    ("isbilling", "int"),
    ("adspacetype", "int"),
    ("adspacetypename", "string"),
    ("devicetype", "int"),
    ("processnode", "int"),
    ("apptype", "int"),
    ("district", "string"),
    ("paymode", "int"),
    ("isbid", "int"),
    ("bidprice", "double"),
    ("winprice", "double"),
    ("iswin", "int"),
    ("cur", "string"),
    ("rate", "double"),
    ("cnywinprice", "double"),
    ("imei", "string"),
    ("mac", "string"),
    ("idfa", "string"),
    ("openudid", "string"),
    ("androidid", "string"),
    ("rtbprovince", "string"),
    ("rtbcity", "string"),
    ("rtbdistrict", "string"),
    ("rtbstreet", "string"),
    ("storeurl", "string"),
    ("realip", "string"),
    ("isqualityapp", "int"),
    ("bidfloor", "double"),
    ("aw", "int"),
    ("ah", "int"),
    ("imeimd5", "string"),
    ("macmd5", "string"),
    ("idfamd5", "string"),
    ("openudidmd5", "string"),
    ("androididmd5", "string"),
    ("imeisha1", "string"),
    ("macsha1", "string"),
    ("idfasha1", "string"),
    ("openudidsha1", "string"),
    ("androididsha1", "string"),
    ("uuidunknow", "string"),
    ("userid", "string"),
    ("iptype", "int"),
    ("initbidprice", "double"),
    ("adpayment", "double"),
    ("agentrate", "double"),
    ("lomarkrate", "double"),
    ("adxrate", "double"),
    ("title", "string"),
    ("keywords", "string"),
    ("tagid", "string"),
    ("callbackdate", "string"),
    ("channelid", "string"),
    ("mediatype", "int"),
]

LOG_FIELD_COUNT = len(LOG_FIELDS)

_TYPES = {"string": StringType(), "int": IntegerType(), "double": DoubleType()}

LOG_SCHEMA = StructType([StructField(name, _TYPES[kind], True) for name, kind in LOG_FIELDS])

NUMERIC_FIELDS: list[tuple[str, str]] = [(n, k) for n, k in LOG_FIELDS if k != "string"]

# Device id columns in priority order, with the prefix of the primary id
# (the column name) and the prefix used inside identity lists.
DEVICE_ID_COLUMNS: list[tuple[str, str]] = [
    ("imei", "IM:"),
    ("mac", "MC:"),
    ("idfa", "ID:"),
    ("openudid", "OID:"),
    ("androidid", "AID:"),
]
