"""The three published datasets: their file codes, bronze tables and declared columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from tallyhouse.sources.dialect import Dialect

PAYER_ID = "applicable_manufacturer_or_applicable_gpo_making_payment_id"
PAYER_NAME = "applicable_manufacturer_or_applicable_gpo_making_payment_name"
PAYER_STATE = "applicable_manufacturer_or_applicable_gpo_making_payment_st"

# Maps a declared column to the alternative name it may have in a file header.
COLUMN_ALIASES = {
    PAYER_STATE: "applicable_manufacturer_or_applicable_gpo_making_payment_state"
}

# Source columns shared by general and research payments, in file order.
_PAYMENT_CORE_COLUMNS = (
    "record_id",
    "program_year",
    "date_of_payment",
    "total_amount_of_payment_usdollars",
)
_PAYMENT_DETAIL_COLUMNS = (
    "form_of_payment_or_transfer_of_value",
    "covered_recipient_profile_id",
    "covered_recipient_type",
    "covered_recipient_npi",
    "covered_recipient_first_name",
    "covered_recipient_last_name",
    "covered_recipient_specialty_1",
    "recipient_city",
    "recipient_state",
    "teaching_hospital_id",
    "teaching_hospital_name",
    PAYER_ID,
    PAYER_NAME,
    PAYER_STATE,
    "related_product_indicator",
    "dispute_status_for_publication",
    "delay_in_publication_indicator",
    "change_type",
)
INVESTIGATOR_COLUMNS = tuple(
    f"principal_investigator_{number}_profile_id" for number in (1, 2, 3)
)
STUDY_COLUMNS = (
    "study_id",
    "name_of_study",
    "context_of_research",
    *INVESTIGATOR_COLUMNS,
)


@dataclass(frozen=True)
class Dataset:
    """A source dataset. ``code`` appears in its file names; ``amount_column`` is used for control totals.

    Columns are strings unless listed in ``types``. Headerless files must match ``columns`` exactly.
    """

    code: str
    name: str
    table: str
    columns: tuple[str, ...]
    amount_column: str
    dialect: Dialect = Dialect()
    types: Mapping[str, str] = field(default_factory=dict)

    def as_sent(
        self,
        table: str | None = None,
        schema: Mapping[str, str] | None = None,
        **options: Any,
    ) -> Dataset:
        """Return a copy with source-specific overrides for the table, schema and ``Dialect`` options."""
        dataset = replace(
            self, table=table or self.table, dialect=replace(self.dialect, **options)
        )
        if schema is None:
            return dataset
        column_types = {name.lower(): data_type for name, data_type in schema.items()}
        non_string_types = {
            name: data_type
            for name, data_type in column_types.items()
            if data_type != "string"
        }
        return replace(dataset, columns=tuple(column_types), types=non_string_types)


GENERAL = Dataset(
    code="GNRL",
    name="general",
    table="gnrl_payments",
    columns=(
        *_PAYMENT_CORE_COLUMNS,
        "number_of_payments_included_in_total_amount",
        "nature_of_payment_or_transfer_of_value",
        *_PAYMENT_DETAIL_COLUMNS,
    ),
    amount_column="total_amount_of_payment_usdollars",
)
RESEARCH = Dataset(
    code="RSRCH",
    name="research",
    table="rsrch_payments",
    columns=(*_PAYMENT_CORE_COLUMNS, *_PAYMENT_DETAIL_COLUMNS, *STUDY_COLUMNS),
    amount_column="total_amount_of_payment_usdollars",
)
OWNERSHIP = Dataset(
    code="OWNRSHP",
    name="ownership",
    table="ownrshp_interests",
    columns=(
        "record_id",
        "program_year",
        "physician_profile_id",
        PAYER_ID,
        PAYER_NAME,
        "total_amount_invested_usdollars",
        "value_of_interest",
        "terms_of_interest",
        "change_type",
    ),
    amount_column="total_amount_invested_usdollars",
)

DATASETS = {dataset.code: dataset for dataset in (GENERAL, RESEARCH, OWNERSHIP)}

# Maps each silver payment category to its source dataset.
PAYMENT_DATASETS = {"GENERAL": GENERAL, "RESEARCH": RESEARCH}
