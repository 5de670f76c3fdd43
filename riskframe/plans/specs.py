"""Aggregation specs of the feature blocks: ``{column: [function, ...]}``.

These lists fix which statistics the feature table holds and how they are
named (``<prefix><column>_<FUNCTION>``), so they must stay as they are for a
trained model to find its features.  Columns missing from the input are
skipped by the compiler.
"""

# External credits, all of them (prefix BUREAU_).
BUREAU_AGG = {
    "SK_ID_BUREAU": ["nunique"],
    "DAYS_CREDIT": ["min", "max", "mean"],
    "DAYS_CREDIT_ENDDATE": ["min", "max"],
    "AMT_CREDIT_MAX_OVERDUE": ["max", "mean"],
    "AMT_CREDIT_SUM": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_OVERDUE": ["max", "mean", "sum"],
    "AMT_ANNUITY": ["mean"],
    "DEBT_CREDIT_DIFF": ["mean", "sum"],
    "MONTHS_BALANCE_MEAN": ["mean", "var"],
    "MONTHS_BALANCE_SIZE": ["mean", "sum"],
    "STATUS_0": ["mean"],
    "STATUS_1": ["mean"],
    "STATUS_12345": ["mean"],
    "STATUS_C": ["mean"],
    "STATUS_X": ["mean"],
    "CREDIT_ACTIVE_Active": ["mean"],
    "CREDIT_ACTIVE_Closed": ["mean"],
    "CREDIT_ACTIVE_Sold": ["mean"],
    "CREDIT_TYPE_Consumer credit": ["mean"],
    "CREDIT_TYPE_Credit card": ["mean"],
    "CREDIT_TYPE_Car loan": ["mean"],
    "CREDIT_TYPE_Mortgage": ["mean"],
    "CREDIT_TYPE_Microloan": ["mean"],
    "LL_AMT_CREDIT_SUM_OVERDUE": ["mean"],
    "LL_DEBT_CREDIT_DIFF": ["mean"],
    "LL_STATUS_12345": ["mean"],
}

# Active external credits (prefix BUREAU_ACTIVE_).
BUREAU_ACTIVE_AGG = {
    "DAYS_CREDIT": ["max", "mean"],
    "DAYS_CREDIT_ENDDATE": ["min", "max"],
    "AMT_CREDIT_MAX_OVERDUE": ["max", "mean"],
    "AMT_CREDIT_SUM": ["max", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["mean", "sum"],
    "AMT_CREDIT_SUM_OVERDUE": ["max", "mean"],
    "DAYS_CREDIT_UPDATE": ["min", "mean"],
    "DEBT_PERCENTAGE": ["mean"],
    "DEBT_CREDIT_DIFF": ["mean"],
    "CREDIT_TO_ANNUITY_RATIO": ["mean"],
    "MONTHS_BALANCE_MEAN": ["mean", "var"],
    "MONTHS_BALANCE_SIZE": ["mean", "sum"],
}

# Closed external credits (prefix BUREAU_CLOSED_).
BUREAU_CLOSED_AGG = {
    "DAYS_CREDIT": ["max", "var"],
    "DAYS_CREDIT_ENDDATE": ["max"],
    "AMT_CREDIT_MAX_OVERDUE": ["max", "mean"],
    "AMT_CREDIT_SUM_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["max", "sum"],
    "DAYS_CREDIT_UPDATE": ["max"],
    "ENDDATE_DIF": ["mean"],
    "STATUS_12345": ["mean"],
}

# One block per external credit type (prefix BUREAU_<TYPE>_).
BUREAU_LOAN_TYPE_AGG = {
    "DAYS_CREDIT": ["mean", "max"],
    "AMT_CREDIT_MAX_OVERDUE": ["mean", "max"],
    "AMT_CREDIT_SUM": ["mean", "max"],
    "AMT_CREDIT_SUM_DEBT": ["mean", "max"],
    "DEBT_PERCENTAGE": ["mean"],
    "DEBT_CREDIT_DIFF": ["mean"],
    "DAYS_CREDIT_ENDDATE": ["max"],
}

# Credits opened in the last 6 or 12 months (prefix BUREAU_LAST<k>M_).
BUREAU_TIME_AGG = {
    "AMT_CREDIT_MAX_OVERDUE": ["max", "mean"],
    "AMT_CREDIT_SUM_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM": ["max", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["mean", "sum"],
    "DEBT_PERCENTAGE": ["mean"],
    "DEBT_CREDIT_DIFF": ["mean"],
    "STATUS_0": ["mean"],
    "STATUS_12345": ["mean"],
}

# Earlier applications, all of them (prefix PREV_).
PREVIOUS_AGG = {
    "SK_ID_PREV": ["nunique"],
    "AMT_ANNUITY": ["min", "max", "mean"],
    "AMT_DOWN_PAYMENT": ["max", "mean"],
    "HOUR_APPR_PROCESS_START": ["min", "max", "mean"],
    "RATE_DOWN_PAYMENT": ["max", "mean"],
    "DAYS_DECISION": ["min", "max", "mean"],
    "CNT_PAYMENT": ["max", "mean"],
    "DAYS_TERMINATION": ["max"],
    "CREDIT_TO_ANNUITY_RATIO": ["mean", "max"],
    "APPLICATION_CREDIT_DIFF": ["min", "max", "mean"],
    "APPLICATION_CREDIT_RATIO": ["min", "max", "mean", "var"],
    "DOWN_PAYMENT_TO_CREDIT": ["mean"],
}

# Active approved loans with their repayment so far (prefix PREV_ACTIVE_).
PREVIOUS_ACTIVE_AGG = {
    "SK_ID_PREV": ["nunique"],
    "SIMPLE_INTERESTS": ["mean"],
    "AMT_ANNUITY": ["max", "sum"],
    "AMT_APPLICATION": ["max", "mean"],
    "AMT_CREDIT": ["sum"],
    "AMT_DOWN_PAYMENT": ["max", "mean"],
    "DAYS_DECISION": ["min", "mean"],
    "CNT_PAYMENT": ["mean", "sum"],
    "DAYS_LAST_DUE_1ST_VERSION": ["min", "max", "mean"],
    "AMT_PAYMENT": ["sum"],
    "INSTALMENT_PAYMENT_DIFF": ["mean", "max"],
    "REMAINING_DEBT": ["max", "mean", "sum"],
    "REPAYMENT_RATIO": ["mean"],
}

# Approved earlier applications (prefix APPROVED_).
PREVIOUS_APPROVED_AGG = {
    "SK_ID_PREV": ["nunique"],
    "AMT_ANNUITY": ["min", "max", "mean"],
    "AMT_CREDIT": ["min", "max", "mean"],
    "AMT_DOWN_PAYMENT": ["max"],
    "AMT_GOODS_PRICE": ["max"],
    "HOUR_APPR_PROCESS_START": ["min", "max"],
    "DAYS_DECISION": ["min", "mean"],
    "CNT_PAYMENT": ["max", "mean"],
    "DAYS_TERMINATION": ["mean"],
    "CREDIT_TO_ANNUITY_RATIO": ["mean", "max"],
    "APPLICATION_CREDIT_DIFF": ["max"],
    "APPLICATION_CREDIT_RATIO": ["min", "max", "mean"],
    "DAYS_FIRST_DRAWING": ["max", "mean"],
    "DAYS_FIRST_DUE": ["min", "mean"],
    "DAYS_LAST_DUE_1ST_VERSION": ["min", "max", "mean"],
    "DAYS_LAST_DUE": ["max", "mean"],
    "DAYS_LAST_DUE_DIFF": ["min", "max", "mean"],
    "SIMPLE_INTERESTS": ["min", "max", "mean"],
}

# Refused earlier applications (prefix REFUSED_).
PREVIOUS_REFUSED_AGG = {
    "AMT_APPLICATION": ["max", "mean"],
    "AMT_CREDIT": ["min", "max"],
    "DAYS_DECISION": ["min", "max", "mean"],
    "CNT_PAYMENT": ["max", "mean"],
    "APPLICATION_CREDIT_DIFF": ["min", "max", "mean", "var"],
    "APPLICATION_CREDIT_RATIO": ["min", "mean"],
    "NAME_CONTRACT_TYPE_Consumer loans": ["mean"],
    "NAME_CONTRACT_TYPE_Cash loans": ["mean"],
    "NAME_CONTRACT_TYPE_Revolving loans": ["mean"],
}

# Loans with at least one payment after its due day (prefix PREV_LATE_).
PREVIOUS_LATE_PAYMENTS_AGG = {
    "DAYS_DECISION": ["min", "max", "mean"],
    "DAYS_LAST_DUE_1ST_VERSION": ["min", "max", "mean"],
    "APPLICATION_CREDIT_DIFF": ["min"],
    "NAME_CONTRACT_TYPE_Consumer loans": ["mean"],
    "NAME_CONTRACT_TYPE_Cash loans": ["mean"],
    "NAME_CONTRACT_TYPE_Revolving loans": ["mean"],
}

# Consumer and cash loans (prefix PREV_Consumer_, PREV_Cash_).
PREVIOUS_LOAN_TYPE_AGG = {
    "AMT_CREDIT": ["sum"],
    "AMT_ANNUITY": ["mean", "max"],
    "SIMPLE_INTERESTS": ["min", "mean", "max", "var"],
    "APPLICATION_CREDIT_DIFF": ["min", "var"],
    "APPLICATION_CREDIT_RATIO": ["min", "max", "mean"],
    "DAYS_DECISION": ["max"],
    "DAYS_LAST_DUE_1ST_VERSION": ["max", "mean"],
    "CNT_PAYMENT": ["mean"],
}

# Applications decided in the last 12 or 24 months (prefix PREV_LAST<k>M_).
PREVIOUS_TIME_AGG = {
    "AMT_CREDIT": ["sum"],
    "AMT_ANNUITY": ["mean", "max"],
    "SIMPLE_INTERESTS": ["mean", "max"],
    "DAYS_DECISION": ["min", "mean"],
    "DAYS_LAST_DUE_1ST_VERSION": ["min", "max", "mean"],
    "APPLICATION_CREDIT_DIFF": ["min"],
    "APPLICATION_CREDIT_RATIO": ["min", "max", "mean"],
    "NAME_CONTRACT_TYPE_Consumer loans": ["mean"],
    "NAME_CONTRACT_TYPE_Cash loans": ["mean"],
    "NAME_CONTRACT_TYPE_Revolving loans": ["mean"],
}

# Monthly POS and cash loan balances (prefix POS_).
POS_CASH_AGG = {
    "SK_ID_PREV": ["nunique"],
    "MONTHS_BALANCE": ["min", "max", "size"],
    "SK_DPD": ["max", "mean", "sum", "var"],
    "SK_DPD_DEF": ["max", "mean", "sum"],
    "LATE_PAYMENT": ["mean"],
}

# Instalment payments, all of them (prefix INS_).
INSTALLMENTS_AGG = {
    "SK_ID_PREV": ["size", "nunique"],
    "DAYS_ENTRY_PAYMENT": ["min", "max", "mean"],
    "AMT_INSTALMENT": ["min", "max", "mean", "sum"],
    "AMT_PAYMENT": ["min", "max", "mean", "sum"],
    "DPD": ["max", "mean", "var"],
    "DBD": ["max", "mean", "var"],
    "PAYMENT_DIFFERENCE": ["mean"],
    "PAYMENT_RATIO": ["mean"],
    "LATE_PAYMENT": ["mean", "sum"],
    "SIGNIFICANT_LATE_PAYMENT": ["mean", "sum"],
    "LATE_PAYMENT_RATIO": ["mean"],
    "DPD_7": ["mean"],
    "DPD_15": ["mean"],
    "PAID_OVER": ["mean"],
}

# Instalments of loans active in the last 36 or 60 months (prefix INS_<k>M_).
INSTALLMENTS_TIME_AGG = {
    "SK_ID_PREV": ["size"],
    "DAYS_ENTRY_PAYMENT": ["min", "max", "mean"],
    "AMT_INSTALMENT": ["min", "max", "mean", "sum"],
    "AMT_PAYMENT": ["min", "max", "mean", "sum"],
    "DPD": ["max", "mean", "var"],
    "DBD": ["max", "mean", "var"],
    "PAYMENT_DIFFERENCE": ["mean"],
    "PAYMENT_RATIO": ["mean"],
    "LATE_PAYMENT": ["mean"],
    "SIGNIFICANT_LATE_PAYMENT": ["mean"],
    "LATE_PAYMENT_RATIO": ["mean"],
    "DPD_7": ["mean"],
    "DPD_15": ["mean"],
}

# Monthly card balances, all of them (prefix CC_).
CREDIT_CARD_AGG = {
    "MONTHS_BALANCE": ["min"],
    "AMT_BALANCE": ["max"],
    "AMT_CREDIT_LIMIT_ACTUAL": ["max"],
    "AMT_DRAWINGS_ATM_CURRENT": ["max", "sum"],
    "AMT_DRAWINGS_CURRENT": ["max", "sum"],
    "AMT_DRAWINGS_POS_CURRENT": ["max", "sum"],
    "AMT_INST_MIN_REGULARITY": ["max", "mean"],
    "AMT_PAYMENT_TOTAL_CURRENT": ["max", "mean", "sum", "var"],
    "AMT_TOTAL_RECEIVABLE": ["max", "mean"],
    "CNT_DRAWINGS_ATM_CURRENT": ["max", "mean", "sum"],
    "CNT_DRAWINGS_CURRENT": ["max", "mean", "sum"],
    "CNT_DRAWINGS_POS_CURRENT": ["mean"],
    "SK_DPD": ["mean", "max", "sum"],
    "SK_DPD_DEF": ["max", "sum"],
    "LIMIT_USE": ["max", "mean"],
    "PAYMENT_DIV_MIN": ["min", "mean"],
    "LATE_PAYMENT": ["max", "sum"],
}

# Cards active in the last 12, 24 or 48 months (prefix INS_<k>M_, the name the feature table has always used).
CREDIT_CARD_TIME_AGG = {
    "CNT_DRAWINGS_ATM_CURRENT": ["mean"],
    "SK_DPD": ["max", "sum"],
    "AMT_BALANCE": ["mean", "max"],
    "LIMIT_USE": ["max", "mean"],
}
