"""Table schemas, key columns and sentinel values."""

from datetime import date

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOAN = "loan_number"
PERIOD = "end_of_period"
STATEMENT_KEY = [LOAN, PERIOD]
LINE_KEY = ["file_name", "line_no"]
MESSAGE_KEY = ["topic", "partition_no", "msg_offset"]

# Sentinels that cleaning writes for a blank label, an invalid borrower name and a missing date.
BLANK_LABEL = "Others"
UNNAMED_BORROWER = "OTHER"
UNKNOWN_DATE = date(1850, 1, 1)

# Statuses that appear in the country column when a record's fields are shifted five columns left.
SHIFTED_COUNTRIES = ["Repaid", "Disbursed"]

# Statuses that get special handling in the reports.
FULLY_REPAID = "Fully Repaid"
FULLY_CANCELLED = "Fully Cancelled"
CANCELLED_STATUSES = [FULLY_CANCELLED, "Cancelled"]

# Maps column names in legacy statement tables to their current names.
LEGACY_NAMES = {
    "gaurantor_countrycode": "guarantor_countrycode",
    "gaurantor_country": "guarantor_country",
    "repaid_to_IBRD": "repaid_to_ibrd",
}

AMOUNT_COLUMNS = [
    # Original principal, and the three to-date amounts that sum to it.
    "orig_prin_amount",
    "cancelled_amount",
    "undisbursed_amount",
    "disbursed_amount",
    # Amount repaid to the lender to date, and the outstanding balance (the lender's exposure).
    "repaid_to_ibrd",
    "due_to_ibrd",
    # Foreign exchange gain or loss, and the borrower's debt including it.
    "exchange_adjustment",
    "borrowers_obligation",
    # Amounts sold to, repaid to and still due to third parties.
    "sold_3rd_party",
    "repaid_3rd_party",
    "due_3rd_party",
    # Total due to the lender and third parties.
    "loans_held",
]
DURATION_COLUMNS = ["days_to_sign_the_loan", "time_taken_for_repayment"]


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


# Raw statements from the lender. Headerless files use this column order ("statement order").
STATEMENT_SCHEMA = StructType(
    _fields(DateType(), PERIOD)
    + _fields(StringType(), LOAN, "region", "country_code", "country", "borrower")
    + _fields(StringType(), "guarantor_countrycode", "guarantor_country")
    + _fields(StringType(), "loan_type", "loan_status")
    + _fields(FloatType(), "interest_rate")
    + _fields(StringType(), "curr_of_commitment", "project_id", "project_name")
    + _fields(DoubleType(), *AMOUNT_COLUMNS)
    + _fields(DateType(), "first_repayment_date", "last_repayment_date")
    + _fields(DateType(), "agreement_signing_date", "board_approval_date")
    + _fields(DateType(), "effective_date", "closed_date", "last_disbursed_date")
)

# Cleaned statements. Exports and topic messages use this column order ("export order").
CLEANED_SCHEMA = StructType(
    _fields(StringType(), LOAN, "country_code", "country", "loan_type", "loan_status")
    + _fields(FloatType(), "interest_rate")
    + _fields(StringType(), "project_id", "project_name")
    + _fields(DoubleType(), *AMOUNT_COLUMNS)
    + _fields(DateType(), "first_repayment_date", "last_repayment_date")
    + _fields(
        DateType(), "effective_date", "closed_date", "last_disbursed_date", PERIOD
    )
    + _fields(DoubleType(), *DURATION_COLUMNS)
    + _fields(
        StringType(), "guarantor_country", "guarantor_countrycode", "borrower", "region"
    )
)

# Text files stored as one row per line; line_no is 1-based within each file.
LINE_SCHEMA = StructType(
    _fields(StringType(), "file_name")
    + _fields(LongType(), "line_no")
    + _fields(StringType(), "line_text")
)

MESSAGE_SCHEMA = StructType(
    _fields(StringType(), "topic")
    + _fields(LongType(), "partition_no", "msg_offset")
    + _fields(TimestampType(), "sent_at")
    + _fields(BinaryType(), "msg_key", "msg_value")
)

COUNTRY_SCHEMA = StructType(_fields(StringType(), "country_code", "country"))

TRANSLATION_SCHEMA = StructType(
    _fields(LongType(), "entry_no")
    + _fields(StringType(), "borrower", "translated_name")
)
