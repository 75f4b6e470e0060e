"""Table schema definitions. One spec per table drives projection, casting, table creation and merging."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's name and schema. The first column is the primary key, which is unique and non-null."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def value_columns(self) -> list[str]:
        return self.columns[1:]

    @property
    def staging(self) -> TableSpec:
        """The spec of the staging table that holds a batch before it is merged into this table."""
        return TableSpec(f"staging_{self.name}", self.schema)

    def extended(self, **columns: DataType) -> TableSpec:
        """Return a copy of this spec with the given columns appended."""
        return TableSpec(
            self.name, StructType(self.schema.fields + build_schema(**columns).fields)
        )

    def with_source_folder(self) -> TableSpec:
        """Return a copy with a ``source_folder`` column recording the snapshot each row was last loaded from."""
        return self.extended(source_folder=STRING)

    def as_delivered(self) -> TableSpec:
        """Return a copy without the warehouse-only ``source_folder`` column."""
        return TableSpec(
            self.name, StructType([f for f in self.schema if f.name != "source_folder"])
        )


# Billing entities. Column names and types match the provider's export.
CHARGES = TableSpec(
    "charges",
    build_schema(
        id=STRING,
        status=STRING,
        invoice_id=STRING,
        created=TIMESTAMP_NTZ,
        currency=STRING,
        amount=LONG,
    ),
)
LINE_ITEMS = TableSpec(
    "invoice_line_items", build_schema(id=STRING, invoice_id=STRING, price_id=STRING)
)
PRICES = TableSpec("prices", build_schema(id=STRING, product_id=STRING))
PRODUCTS = TableSpec("products", build_schema(id=STRING, name=STRING))
CUSTOMERS = TableSpec(
    "customers",
    build_schema(
        id=STRING,
        account_balance=LONG,
        address_city=STRING,
        address_country=STRING,
        address_line1=STRING,
        address_line2=STRING,
        address_postal_code=STRING,
        address_state=STRING,
        balance=LONG,
        batch_timestamp=TIMESTAMP_NTZ,
        business_vat_id=STRING,
        created=TIMESTAMP_NTZ,
        currency=STRING,
        default_source_id=STRING,
        deleted=BOOLEAN,
        delinquent=BOOLEAN,
        description=STRING,
        discount_checkout_session=STRING,
        discount_coupon_id=STRING,
        discount_customer_id=STRING,
        discount_end=TIMESTAMP_NTZ,
        discount_invoice=STRING,
        discount_invoice_item=STRING,
        discount_promotion_code_id=STRING,
        discount_start=TIMESTAMP_NTZ,
        discount_subscription=STRING,
        discount_subscription_item=STRING,
        email=STRING,
        invoice_credit_balance=STRING,
        invoice_settings_default_payment_method_id=STRING,
        name=STRING,
        phone=STRING,
        preferred_locales=STRING,
        shipping_address_city=STRING,
        shipping_address_country=STRING,
        shipping_address_line1=STRING,
        shipping_address_line2=STRING,
        shipping_address_postal_code=STRING,
        shipping_address_state=STRING,
        shipping_name=STRING,
        shipping_phone=STRING,
        sources_data_id=STRING,
        tax_exempt=STRING,
        tax_info_tax_id=STRING,
        tax_info_type=STRING,
        tax_ip_address=STRING,
    ),
)

LEDGER = TableSpec(
    "loaded_snapshots", build_schema(folder_name=STRING, loaded_at=TIMESTAMP_NTZ)
)

# Tables synced by default. The customers table contains PII and is opt-in.
SYNCED_TABLES = (CHARGES, LINE_ITEMS, PRICES, PRODUCTS)
ENTITY_TABLES = (*SYNCED_TABLES, CUSTOMERS)

LISTING_SCHEMA = build_schema(
    object_key=STRING, size_bytes=LONG, last_modified=TIMESTAMP_NTZ
)

_CATALOG_COLUMNS = ArrayType(build_schema(name=STRING, type=STRING, comment=STRING))
CATALOG_SCHEMA = build_schema(
    table_name=STRING,
    database_name=STRING,
    columns=_CATALOG_COLUMNS,
    partition_keys=_CATALOG_COLUMNS,
)


def entity(name: str) -> TableSpec:
    """Look up an entity table's spec by name."""
    for spec in ENTITY_TABLES:
        if spec.name == name:
            return spec
    known_tables = ", ".join(spec.name for spec in ENTITY_TABLES)
    raise ValueError(f"unknown table {name!r}; the declared tables are {known_tables}")
