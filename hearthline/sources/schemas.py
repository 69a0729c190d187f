"""Schema definitions and validation for the housing tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
DATE = DateType()
INT = IntegerType()
DOUBLE = DoubleType()
MONEY = DecimalType(12, 2)
# Maps each declared type to the other stored types that Spark can losslessly read as that type.
COMPATIBLE_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "double": ("float", "int"),
    "timestamp_ntz": ("timestamp",),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def without(schema: StructType, *names: str) -> StructType:
    """Return the schema without the named columns."""
    return StructType([field for field in schema if field.name not in names])


def check_schema(
    actual_schema: StructType, expected_schema: StructType, source_name: str
) -> None:
    """Raise ``SchemaError`` if an expected column is missing or has an incompatible type. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        actual_type = actual_types.get(field.name.lower(), "missing")
        expected_type = field.dataType.simpleString()
        if actual_type != expected_type and actual_type not in COMPATIBLE_TYPES.get(
            expected_type, ()
        ):
            errors.append(f"{field.name} is {actual_type}, expected {expected_type}")
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}")


SCHEMAS = {
    "tenancies": build_schema(
        tenancy_ref=ID,
        tenure=TEXT,
        status=TEXT,
        start_date=DATE,
        ended_date=DATE,
        actual_end_date=DATE,
    ),
    "tenancy_instances": build_schema(
        tenancy_ref=ID,
        household_ref=ID,
        start_date=DATE,
        successor_ind=TEXT,
        end_date=DATE,
        termination_reason=TEXT,
        main_tenant_ind=TEXT,
    ),
    "household_persons": build_schema(
        household_ref=ID,
        person_ref=ID,
        hou_refno=ID,
        relationship=TEXT,
        tcy_refno=ID,
        tin_main_tenant_ind=TEXT,
        tcy_act_start_date=DATE,
        tcy_act_end_date=DATE,
        hop_start_date=DATE,
        hop_end_date=DATE,
    ),
    "parties": build_schema(
        person_ref=ID,
        date_of_birth=DATE,
        language=TEXT,
        gender=TEXT,
        nationality=TEXT,
        disabled=TEXT,
        oap=TEXT,
        marital_status=TEXT,
        ethnic_origin=TEXT,
        sexual_orientation=TEXT,
        at_risk_ind=TEXT,
    ),
    "revenue_accounts": build_schema(
        account_number=ID, tenancy_ref=ID, account_start_date=DATE, account_type=TEXT
    ),
    "hb_history": build_schema(
        account_number=ID,
        award_start_date=DATE,
        award_end_date=DATE,
        weekly_amount=MONEY,
    ),
    "tenancy_holdings": build_schema(
        tenancy_ref=ID,
        property_ref=ID,
        start_date=DATE,
        end_date=DATE,
        account_number=ID,
    ),
    "property_addresses": build_schema(
        property_ref=ID, address_refno=ID, postcode=TEXT
    ),
    "property_elements": build_schema(
        property_ref=ID,
        element_code=TEXT,
        attribute_code=TEXT,
        element_numeric_value=DOUBLE,
        start_date=DATE,
        element_end_date=DATE,
    ),
    "rent_ledger": build_schema(
        entry_id=ID,
        tenancy_ref=ID,
        account_number=ID,
        account_kind=TEXT,
        period=DATE,
        balance=MONEY,
        posted_at=TimestampNTZType(),
        note=TEXT,
    ),
    "arrears_events": build_schema(
        row_no=ID,
        source_file=TEXT,
        tenancy_ref=ID,
        dates_arrears=TEXT,
        consec_months=INT,
        consec_weeks=INT,
        opening_balance=MONEY,
    ),
    "modelling_table": build_schema(
        row_no=ID,
        tenancy_ref=ID,
        tenancy_type=TEXT,
        current_tenancy=INT,
        disabled=TEXT,
        at_risk_ind=TEXT,
        gender=TEXT,
        ethnic_origin=TEXT,
        language=TEXT,
        marital_status=TEXT,
        nationality=TEXT,
        relationship=TEXT,
        has_garden=INT,
        n_beds=DOUBLE,
        had_hb=INT,
        oap=TEXT,
        successor_ind=TEXT,
        sexual_orientation=TEXT,
        tenure=TEXT,
        housing_category=TEXT,
        letting_type=TEXT,
        total_months=INT,
        percentage_in_arrears=DOUBLE,
        max_consec_months=INT,
        longterm_arrears_num=INT,
        current_arrears_length=INT,
        last_arrears_status=INT,
    ),
}
