"""Declared schemas of the source tables, so text formats are read without
type inference and every run sees the same types."""

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

APPLICATION_TRAIN = StructType([
    StructField("SK_ID_CURR", LongType()),
    StructField("TARGET", IntegerType()),
    StructField("NAME_CONTRACT_TYPE", StringType()),
    StructField("CODE_GENDER", StringType()),
    StructField("FLAG_OWN_CAR", StringType()),
    StructField("FLAG_OWN_REALTY", StringType()),
    StructField("CNT_CHILDREN", IntegerType()),
    StructField("AMT_INCOME_TOTAL", DoubleType()),
    StructField("AMT_CREDIT", DoubleType()),
    StructField("AMT_ANNUITY", DoubleType()),
    StructField("AMT_GOODS_PRICE", DoubleType()),
    StructField("NAME_TYPE_SUITE", StringType()),
    StructField("NAME_INCOME_TYPE", StringType()),
    StructField("NAME_EDUCATION_TYPE", StringType()),
    StructField("NAME_FAMILY_STATUS", StringType()),
    StructField("REGION_POPULATION_RELATIVE", DoubleType()),
    StructField("DAYS_BIRTH", DoubleType()),
    StructField("DAYS_EMPLOYED", DoubleType()),
    StructField("DAYS_REGISTRATION", DoubleType()),
    StructField("DAYS_ID_PUBLISH", DoubleType()),
    StructField("OWN_CAR_AGE", DoubleType()),
    StructField("FLAG_MOBIL", IntegerType()),
    StructField("FLAG_EMAIL", IntegerType()),
    StructField("OCCUPATION_TYPE", StringType()),
    StructField("CNT_FAM_MEMBERS", DoubleType()),
    StructField("REGION_RATING_CLIENT", IntegerType()),
    StructField("WEEKDAY_APPR_PROCESS_START", StringType()),
    StructField("HOUR_APPR_PROCESS_START", IntegerType()),
    StructField("ORGANIZATION_TYPE", StringType()),
    StructField("EXT_SOURCE_1", DoubleType()),
    StructField("EXT_SOURCE_2", DoubleType()),
    StructField("EXT_SOURCE_3", DoubleType()),
    StructField("APARTMENTS_AVG", DoubleType()),
    StructField("BASEMENTAREA_AVG", DoubleType()),
    StructField("YEARS_BUILD_AVG", DoubleType()),
    StructField("TOTALAREA_MODE", DoubleType()),
    StructField("OBS_30_CNT_SOCIAL_CIRCLE", DoubleType()),
    StructField("DEF_30_CNT_SOCIAL_CIRCLE", DoubleType()),
    StructField("OBS_60_CNT_SOCIAL_CIRCLE", DoubleType()),
    StructField("DEF_60_CNT_SOCIAL_CIRCLE", DoubleType()),
    StructField("DAYS_LAST_PHONE_CHANGE", DoubleType()),
    StructField("FLAG_DOCUMENT_2", IntegerType()),
    StructField("FLAG_DOCUMENT_3", IntegerType()),
    StructField("FLAG_DOCUMENT_4", IntegerType()),
    StructField("FLAG_DOCUMENT_5", IntegerType()),
    StructField("FLAG_DOCUMENT_6", IntegerType()),
    StructField("FLAG_DOCUMENT_7", IntegerType()),
    StructField("FLAG_DOCUMENT_8", IntegerType()),
    StructField("FLAG_DOCUMENT_9", IntegerType()),
    StructField("FLAG_DOCUMENT_10", IntegerType()),
    StructField("FLAG_DOCUMENT_11", IntegerType()),
    StructField("FLAG_DOCUMENT_12", IntegerType()),
    StructField("FLAG_DOCUMENT_13", IntegerType()),
    StructField("FLAG_DOCUMENT_14", IntegerType()),
    StructField("FLAG_DOCUMENT_15", IntegerType()),
    StructField("FLAG_DOCUMENT_16", IntegerType()),
    StructField("FLAG_DOCUMENT_17", IntegerType()),
    StructField("FLAG_DOCUMENT_18", IntegerType()),
    StructField("FLAG_DOCUMENT_19", IntegerType()),
    StructField("FLAG_DOCUMENT_20", IntegerType()),
    StructField("FLAG_DOCUMENT_21", IntegerType()),
    StructField("AMT_REQ_CREDIT_BUREAU_YEAR", DoubleType()),
])

BUREAU = StructType([
    StructField("SK_ID_CURR", LongType()),
    StructField("SK_ID_BUREAU", LongType()),
    StructField("CREDIT_ACTIVE", StringType()),
    StructField("CREDIT_CURRENCY", StringType()),
    StructField("DAYS_CREDIT", DoubleType()),
    StructField("CREDIT_DAY_OVERDUE", DoubleType()),
    StructField("DAYS_CREDIT_ENDDATE", DoubleType()),
    StructField("DAYS_ENDDATE_FACT", DoubleType()),
    StructField("AMT_CREDIT_MAX_OVERDUE", DoubleType()),
    StructField("CNT_CREDIT_PROLONG", IntegerType()),
    StructField("AMT_CREDIT_SUM", DoubleType()),
    StructField("AMT_CREDIT_SUM_DEBT", DoubleType()),
    StructField("AMT_CREDIT_SUM_LIMIT", DoubleType()),
    StructField("AMT_CREDIT_SUM_OVERDUE", DoubleType()),
    StructField("CREDIT_TYPE", StringType()),
    StructField("DAYS_CREDIT_UPDATE", DoubleType()),
    StructField("AMT_ANNUITY", DoubleType()),
])

BUREAU_BALANCE = StructType([
    StructField("SK_ID_BUREAU", LongType()),
    StructField("MONTHS_BALANCE", IntegerType()),
    StructField("STATUS", StringType()),
])

PREVIOUS_APPLICATION = StructType([
    StructField("SK_ID_PREV", LongType()),
    StructField("SK_ID_CURR", LongType()),
    StructField("NAME_CONTRACT_TYPE", StringType()),
    StructField("AMT_ANNUITY", DoubleType()),
    StructField("AMT_APPLICATION", DoubleType()),
    StructField("AMT_CREDIT", DoubleType()),
    StructField("AMT_DOWN_PAYMENT", DoubleType()),
    StructField("AMT_GOODS_PRICE", DoubleType()),
    StructField("WEEKDAY_APPR_PROCESS_START", StringType()),
    StructField("HOUR_APPR_PROCESS_START", IntegerType()),
    StructField("RATE_DOWN_PAYMENT", DoubleType()),
    StructField("NAME_CONTRACT_STATUS", StringType()),
    StructField("DAYS_DECISION", DoubleType()),
    StructField("NAME_PAYMENT_TYPE", StringType()),
    StructField("NAME_TYPE_SUITE", StringType()),
    StructField("NAME_CLIENT_TYPE", StringType()),
    StructField("NAME_PORTFOLIO", StringType()),
    StructField("NAME_PRODUCT_TYPE", StringType()),
    StructField("CHANNEL_TYPE", StringType()),
    StructField("NAME_YIELD_GROUP", StringType()),
    StructField("PRODUCT_COMBINATION", StringType()),
    StructField("CNT_PAYMENT", DoubleType()),
    StructField("DAYS_FIRST_DRAWING", DoubleType()),
    StructField("DAYS_FIRST_DUE", DoubleType()),
    StructField("DAYS_LAST_DUE_1ST_VERSION", DoubleType()),
    StructField("DAYS_LAST_DUE", DoubleType()),
    StructField("DAYS_TERMINATION", DoubleType()),
    StructField("NFLAG_INSURED_ON_APPROVAL", DoubleType()),
])

POS_CASH_BALANCE = StructType([
    StructField("SK_ID_PREV", LongType()),
    StructField("SK_ID_CURR", LongType()),
    StructField("MONTHS_BALANCE", IntegerType()),
    StructField("CNT_INSTALMENT", DoubleType()),
    StructField("CNT_INSTALMENT_FUTURE", DoubleType()),
    StructField("NAME_CONTRACT_STATUS", StringType()),
    StructField("SK_DPD", IntegerType()),
    StructField("SK_DPD_DEF", IntegerType()),
])

INSTALLMENTS_PAYMENTS = StructType([
    StructField("SK_ID_PREV", LongType()),
    StructField("SK_ID_CURR", LongType()),
    StructField("NUM_INSTALMENT_VERSION", DoubleType()),
    StructField("NUM_INSTALMENT_NUMBER", IntegerType()),
    StructField("DAYS_INSTALMENT", DoubleType()),
    StructField("DAYS_ENTRY_PAYMENT", DoubleType()),
    StructField("AMT_INSTALMENT", DoubleType()),
    StructField("AMT_PAYMENT", DoubleType()),
])

CREDIT_CARD_BALANCE = StructType([
    StructField("SK_ID_PREV", LongType()),
    StructField("SK_ID_CURR", LongType()),
    StructField("MONTHS_BALANCE", IntegerType()),
    StructField("AMT_BALANCE", DoubleType()),
    StructField("AMT_CREDIT_LIMIT_ACTUAL", IntegerType()),
    StructField("AMT_DRAWINGS_ATM_CURRENT", DoubleType()),
    StructField("AMT_DRAWINGS_CURRENT", DoubleType()),
    StructField("AMT_DRAWINGS_OTHER_CURRENT", DoubleType()),
    StructField("AMT_DRAWINGS_POS_CURRENT", DoubleType()),
    StructField("AMT_INST_MIN_REGULARITY", DoubleType()),
    StructField("AMT_PAYMENT_CURRENT", DoubleType()),
    StructField("AMT_PAYMENT_TOTAL_CURRENT", DoubleType()),
    StructField("AMT_RECEIVABLE_PRINCIPAL", DoubleType()),
    StructField("AMT_RECIVABLE", DoubleType()),
    StructField("AMT_TOTAL_RECEIVABLE", DoubleType()),
    StructField("CNT_DRAWINGS_ATM_CURRENT", DoubleType()),
    StructField("CNT_DRAWINGS_CURRENT", IntegerType()),
    StructField("CNT_DRAWINGS_OTHER_CURRENT", DoubleType()),
    StructField("CNT_DRAWINGS_POS_CURRENT", DoubleType()),
    StructField("CNT_INSTALMENT_MATURE_CUM", DoubleType()),
    StructField("NAME_CONTRACT_STATUS", StringType()),
    StructField("SK_DPD", IntegerType()),
    StructField("SK_DPD_DEF", IntegerType()),
])

PREDICTIONS = StructType([
    StructField("sk_id_curr", LongType()),
    StructField("predicted_class", IntegerType()),
    StructField("proba_class_0", DoubleType()),
    StructField("proba_class_1", DoubleType()),
    StructField("true_class", IntegerType()),
])

PREDICTION_LOGS = StructType([
    StructField("user_id", LongType()),
    StructField("username", StringType()),
    StructField("sk_id_curr", IntegerType()),
    StructField("inference_time_ms", DoubleType()),
    StructField("found", BooleanType()),
    StructField("proba_class_1", DoubleType()),
    StructField("requested_at", TimestampNTZType()),
])

LOOKUP_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("user_id", LongType()),
    StructField("username", StringType()),
    StructField("sk_id_text", StringType()),
    StructField("inference_time_ms", DoubleType()),
    StructField("requested_at", TimestampNTZType()),
])

SCHEMAS = {
    "application_train": APPLICATION_TRAIN,
    "bureau": BUREAU,
    "bureau_balance": BUREAU_BALANCE,
    "previous_application": PREVIOUS_APPLICATION,
    "pos_cash_balance": POS_CASH_BALANCE,
    "installments_payments": INSTALLMENTS_PAYMENTS,
    "credit_card_balance": CREDIT_CARD_BALANCE,
    "predictions": PREDICTIONS,
    "prediction_logs": PREDICTION_LOGS,
    "lookup_requests": LOOKUP_REQUESTS,
}
