"""Declarative definitions of the invoice and expense entities, so that both can share the same operators."""

from dataclasses import dataclass

from ledger_sync.schemas import AMOUNT_TYPE, AUDIT, LINEAGE, Schema

# Invoice fields staged from the API, in staging column order.
INVOICE_FIELDS = tuple("""
    id custom_id document_type proforma_followup_document correction_id num number_format_id variable_symbol
    your_name your_street your_city your_zip your_country your_registration_no your_vat_no your_local_vat_no
    client_name client_street client_city client_zip client_country client_registration_no client_vat_no
    client_local_vat_no client_has_delivery_address client_delivery_name client_delivery_street
    client_delivery_city client_delivery_zip client_delivery_country subject_id subject_custom_id generator_id
    related_id paypal gopay token status order_number issued_on taxable_fulfillment_due due due_on sent_at
    paid_on reminder_sent_at cancelled_at uncollectible_at locked_at webinvoice_seen_on note footer_note
    private_note tags bank_account iban swift_bic iban_visibility show_already_paid_note_in_pdf payment_method
    custom_payment_method hide_bank_account currency exchange_rate language transferred_tax_liability
    supply_code oss vat_price_mode subtotal total native_subtotal native_total remaining_amount
    remaining_native_amount html_url public_html_url url pdf_url subject_url created_at updated_at
    """.split())

# Expense fields staged from the API, in staging column order.
EXPENSE_FIELDS = tuple("""
    id custom_id num original_number variable_symbol supplier_name supplier_street supplier_city supplier_zip
    supplier_country supplier_registration_no supplier_vat_no supplier_local_vat_no subject_id status
    document_type issued_on taxable_fulfillment_due received_on due_on remind_due_date paid_on locked_at
    description private_note tags bank_account iban swift_bic payment_method custom_payment_method currency
    exchange_rate transferred_tax_liability vat_price_mode supply_code proportional_vat_deduction
    tax_deductible subtotal total native_subtotal native_total html_url url subject_url created_at updated_at
    """.split())


def json_key(field: str) -> str:
    """Return the source JSON key for a staged field."""
    return "number" if field == "num" else field


@dataclass(frozen=True)
class LedgerColumn:
    """Mapping from a staged field to a ledger column. ``width`` is the maximum string length in code points."""

    column: str
    field: str
    dtype: str = "string"
    width: int | None = None


@dataclass(frozen=True, eq=False)
class Entity:
    """Staging fields, column types and merge key for one document type.

    If ``numeric_id`` is true, a non-numeric id is staged as null, so the document is inserted without a
    key. Otherwise, the id is staged unchanged and the ledger rejects the document.
    """

    name: str
    resource: str
    fields: tuple[str, ...]
    values: tuple[LedgerColumn, ...]
    key: tuple[str, ...]
    local_columns: Schema
    numeric_id: bool

    @property
    def surrogate(self) -> str:
        """The name of the ledger's surrogate key column."""
        return f"{self.name}_id"

    @property
    def payload(self) -> tuple[str, ...]:
        """The non-key ledger columns that an upsert overwrites on a match."""
        return tuple(
            value.column for value in self.values if value.column not in self.key
        )

    @property
    def ledger_fields(self) -> tuple[str, ...]:
        """The staged fields that map to ledger columns."""
        return tuple(value.field for value in self.values)

    @property
    def staging_schema(self) -> Schema:
        return {**LINEAGE, **dict.fromkeys(self.fields, "string")}

    @property
    def ledger_schema(self) -> Schema:
        column_types = {value.column: value.dtype for value in self.values}
        return {self.surrogate: "bigint", **column_types, **self.local_columns, **AUDIT}


INVOICES = Entity(
    name="invoice",
    resource="invoices",
    fields=INVOICE_FIELDS,
    values=(
        LedgerColumn("your_name", "your_name"),
        LedgerColumn("id_source", "id", "bigint"),
        LedgerColumn("num", "num"),
        LedgerColumn("document_type", "document_type", width=80),
        LedgerColumn("variable_symbol", "variable_symbol", "bigint"),
        LedgerColumn("issued_on", "issued_on", "date"),
        LedgerColumn("client_name", "client_name"),
        LedgerColumn("client_ic", "client_registration_no", width=20),
        LedgerColumn("subtotal", "subtotal", AMOUNT_TYPE),
        LedgerColumn("tags", "tags", width=90),
    ),
    key=("id_source", "your_name"),
    local_columns={},
    numeric_id=True,
)

EXPENSES = Entity(
    name="expense",
    resource="expenses",
    fields=EXPENSE_FIELDS,
    values=(
        LedgerColumn("id_source", "id", "bigint"),
        LedgerColumn("num", "num"),
        LedgerColumn("variable_symbol", "variable_symbol", "bigint"),
        LedgerColumn("issued_on", "issued_on", "date"),
        LedgerColumn("supplier_name", "supplier_name"),
        LedgerColumn("supplier_ic", "supplier_registration_no", width=20),
        LedgerColumn("subtotal", "subtotal", AMOUNT_TYPE),
        LedgerColumn("tags", "tags", width=90),
    ),
    key=("id_source",),
    local_columns={
        "deletion_type": "string",
        "del_flg": "string",
        "deleted_dt": "timestamp_ntz",
        "client_checked_flg": "string",
    },
    numeric_id=False,
)

ENTITIES = (INVOICES, EXPENSES)
RESOURCES = tuple(entity.resource for entity in ENTITIES)
