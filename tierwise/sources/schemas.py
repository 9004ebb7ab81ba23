"""Declared schemas of the five source tables (read with these, never inferred)."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


MEMBER_SNAPSHOT = _s(
    ("cust_id", StringType()),
    ("partition_date", DateType()),
    ("cat_cust_name", StringType()),
    ("cust_enroll_date", DateType()),
    ("cust_gender_desc", StringType()),
    ("cust_age_num", IntegerType()),
    ("city_name", StringType()),
    ("contact_email_flg", BooleanType()),
    ("contact_phone_flg", BooleanType()),
    ("contact_push_flg", BooleanType()),
    ("cust_active_store_card_flg", BooleanType()),
    ("cust_active_deb_flg", BooleanType()),
    ("cust_active_omp_flg", BooleanType()),
    ("cust_stock_point_amt", LongType()),
    ("exp_point_current_month_amt", LongType()),
    ("exp_point_next_month_amt", LongType()),
)

PURCHASE_TXN = _s(
    ("cust_id", StringType()),
    ("tran_id", StringType()),
    ("tran_date", DateType()),
    ("mes", DateType()),
    ("tran_amt", DoubleType()),
    ("point_amt", DoubleType()),
    ("tran_type", StringType()),
    ("tran_valid_flg", IntegerType()),
    ("channel_name", StringType()),
    ("payment_method_name", StringType()),
)

REDEMPTION_TXN = _s(
    ("cust_id", StringType()),
    ("redemption_id", StringType()),
    ("redemption_date", DateType()),
    ("mes", DateType()),
    ("redemption_points_amt", LongType()),
    ("return_flag", BooleanType()),
    ("price_type_desc", StringType()),
    ("award_family_type_name", StringType()),
    ("tipo_pos", StringType()),
    ("redemption_campaign_desc", StringType()),
    ("channel_name", StringType()),
)

STAFF_LIST = _s(("cust_id", StringType()))

CAMPAIGN_EXEC = _s(
    ("campaign_id", StringType()),
    ("cust_id", StringType()),
    ("scoring_month", DateType()),
    ("exec_date", DateType()),
    ("action_type", StringType()),
    ("channel", StringType()),
    ("retailer", StringType()),
    ("unit_cost", DoubleType()),
)

SCHEMAS = {
    "member_snapshot": MEMBER_SNAPSHOT,
    "purchase_txn": PURCHASE_TXN,
    "redemption_txn": REDEMPTION_TXN,
    "staff_list": STAFF_LIST,
    "campaign_exec": CAMPAIGN_EXEC,
}
