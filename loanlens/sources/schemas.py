"""Declared schemas of the raw loan tables.

Jobs read against these instead of inferring, so a changed export fails loudly
at the scan rather than producing silently different features.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, D, S, I, TS = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_APPLICATION_COLUMNS = [
    ("NAME_CONTRACT_TYPE", S), ("CODE_GENDER", S), ("FLAG_OWN_CAR", S), ("FLAG_OWN_REALTY", S),
    ("CNT_CHILDREN", L), ("AMT_INCOME_TOTAL", D), ("AMT_CREDIT", D), ("AMT_ANNUITY", D),
    ("AMT_GOODS_PRICE", D), ("NAME_TYPE_SUITE", S), ("NAME_INCOME_TYPE", S), ("NAME_EDUCATION_TYPE", S),
    ("NAME_FAMILY_STATUS", S), ("NAME_HOUSING_TYPE", S), ("OCCUPATION_TYPE", S), ("ORGANIZATION_TYPE", S),
    ("REGION_POPULATION_RELATIVE", D), ("DAYS_BIRTH", L), ("DAYS_EMPLOYED", L), ("DAYS_REGISTRATION", D),
    ("DAYS_ID_PUBLISH", L), ("OWN_CAR_AGE", D), ("CNT_FAM_MEMBERS", D), ("REGION_RATING_CLIENT", L),
    ("HOUR_APPR_PROCESS_START", L), ("EXT_SOURCE_1", D), ("EXT_SOURCE_2", D), ("EXT_SOURCE_3", D),
    ("DAYS_LAST_PHONE_CHANGE", D), ("AMT_REQ_CREDIT_BUREAU_YEAR", D), ("FLAG_DOCUMENT_3", L),
]

SCHEMAS: dict[str, T.StructType] = {
    "application_train": _schema(("SK_ID_CURR", L), ("TARGET", I), *_APPLICATION_COLUMNS),
    "application_test": _schema(("SK_ID_CURR", L), *_APPLICATION_COLUMNS),
    "bureau": _schema(
        ("SK_ID_BUREAU", L), ("SK_ID_CURR", L), ("CREDIT_ACTIVE", S), ("CREDIT_CURRENCY", S),
        ("DAYS_CREDIT", L), ("CREDIT_DAY_OVERDUE", L), ("DAYS_CREDIT_ENDDATE", D), ("DAYS_ENDDATE_FACT", D),
        ("AMT_CREDIT_MAX_OVERDUE", D), ("CNT_CREDIT_PROLONG", L), ("AMT_CREDIT_SUM", D),
        ("AMT_CREDIT_SUM_DEBT", D), ("AMT_CREDIT_SUM_LIMIT", D), ("AMT_CREDIT_SUM_OVERDUE", D),
        ("CREDIT_TYPE", S), ("DAYS_CREDIT_UPDATE", L), ("AMT_ANNUITY", D),
    ),
    "bureau_balance": _schema(("SK_ID_BUREAU", L), ("MONTHS_BALANCE", L), ("STATUS", S)),
    "previous_application": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NAME_CONTRACT_TYPE", S), ("AMT_ANNUITY", D),
        ("AMT_APPLICATION", D), ("AMT_CREDIT", D), ("AMT_DOWN_PAYMENT", D), ("AMT_GOODS_PRICE", D),
        ("WEEKDAY_APPR_PROCESS_START", S), ("HOUR_APPR_PROCESS_START", L), ("FLAG_LAST_APPL_PER_CONTRACT", S),
        ("NFLAG_LAST_APPL_IN_DAY", L), ("RATE_DOWN_PAYMENT", D), ("NAME_CASH_LOAN_PURPOSE", S),
        ("NAME_CONTRACT_STATUS", S), ("DAYS_DECISION", L), ("NAME_PAYMENT_TYPE", S), ("CODE_REJECT_REASON", S),
        ("NAME_CLIENT_TYPE", S), ("NAME_PORTFOLIO", S), ("CHANNEL_TYPE", S), ("SELLERPLACE_AREA", L),
        ("CNT_PAYMENT", D), ("NAME_YIELD_GROUP", S), ("DAYS_FIRST_DRAWING", D), ("DAYS_FIRST_DUE", D),
        ("DAYS_LAST_DUE_1ST_VERSION", D), ("DAYS_LAST_DUE", D), ("DAYS_TERMINATION", D),
        ("NFLAG_INSURED_ON_APPROVAL", D),
    ),
    "pos_cash_balance": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("MONTHS_BALANCE", L), ("CNT_INSTALMENT", D),
        ("CNT_INSTALMENT_FUTURE", D), ("NAME_CONTRACT_STATUS", S), ("SK_DPD", L), ("SK_DPD_DEF", L),
    ),
    "installments_payments": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NUM_INSTALMENT_VERSION", D), ("NUM_INSTALMENT_NUMBER", L),
        ("DAYS_INSTALMENT", D), ("DAYS_ENTRY_PAYMENT", D), ("AMT_INSTALMENT", D), ("AMT_PAYMENT", D),
    ),
    "credit_card_balance": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("MONTHS_BALANCE", L), ("AMT_BALANCE", D),
        ("AMT_CREDIT_LIMIT_ACTUAL", L), ("AMT_DRAWINGS_ATM_CURRENT", D), ("AMT_DRAWINGS_CURRENT", D),
        ("AMT_DRAWINGS_POS_CURRENT", D), ("AMT_INST_MIN_REGULARITY", D), ("AMT_PAYMENT_CURRENT", D),
        ("AMT_PAYMENT_TOTAL_CURRENT", D), ("AMT_RECEIVABLE_PRINCIPAL", D), ("AMT_TOTAL_RECEIVABLE", D),
        ("CNT_DRAWINGS_ATM_CURRENT", D), ("CNT_DRAWINGS_CURRENT", L), ("CNT_INSTALMENT_MATURE_CUM", D),
        ("NAME_CONTRACT_STATUS", S), ("SK_DPD", L), ("SK_DPD_DEF", L),
    ),
    "score_requests": _schema(
        ("REQUEST_ID", L), ("SK_ID_CURR", L), ("REFERENCE_ID", L), ("CHANNEL", S),
        ("REQUESTED_AT", TS), ("RECEIVED_AT", TS), ("PAYLOAD", S),
    ),
}

# The eight tables of the feature pipeline, and the request log on top.
LOAN_TABLES = [
    "application_train", "application_test", "bureau", "bureau_balance", "previous_application",
    "pos_cash_balance", "installments_payments", "credit_card_balance",
]
ALL_TABLES = LOAN_TABLES + ["score_requests"]

KEY_COLUMNS = ("SK_ID_CURR", "SK_ID_BUREAU", "SK_ID_PREV")
