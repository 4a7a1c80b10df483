"""Fixed schemas of the register's four extracts and four code tables.

The extracts bind fields by position, so the column order below is the order of the
fields in every delimited file, and it is also the column order of the typed tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "tinyint": T.ByteType(),
    "string": T.StringType(),
    "date": T.DateType(),
}

APPLICATION_MAIN_COLUMNS = """
    application_number bigint
    filing_date date
    publication_date date
    registration_date date
    registration_office_country_code string
    receiving_office_country_code string
    receiving_office_date date
    assigning_office_country_code string
    registration_number string
    legislation_description_code tinyint
    filing_place string
    application_reference_number string
    application_language_code string
    expiry_date date
    termination_date date
    wipo_status_code tinyint
    current_status_date date
    association_category_id string
    ip_office_code string
    associated_application_number bigint
    mark_category string
    divisional_application_country_code string
    divisional_application_number bigint
    divisional_application_date date
    international_registration_number int
    mark_type_code tinyint
    mark_verbal_element_text string
    mark_significant_verbal_element_text string
    mark_translation_text string
    expungement_indicator tinyint
    distinctiveness_indicator tinyint
    distinctiveness_description string
    evidence_of_use_indicator tinyint
    evidence_of_use_description string
    restriction_of_use_description string
    cipo_standard_message_description string
    opposition_start_date date
    opposition_end_date date
    total_nice_classifications_number int
    foreign_application_indicator tinyint
    foreign_registration_indicator tinyint
    used_in_canada_indicator tinyint
    proposed_use_in_canada_indicator tinyint
    classification_term_office_country_code string
    classification_term_source_category string
    classification_term_english_description string
    publication_id string
    publication_status string
    authorization_of_use_date date
    authorization_code int
    authorization_description string
    register_code tinyint
    application_abandoned_date date
    cipo_status_code tinyint
    allowed_date date
    renewal_date date
    trademark_class_code tinyint
    geographical_indication_kind_category_code tinyint
    geographical_indication_translation_sequence_number int
    geographical_indication_translation_text string
    doubtful_case_application_number int
    doubtful_case_registration_number string
"""

INTERESTED_PARTY_COLUMNS = """
    application_number bigint
    party_type_code tinyint
    party_language_code string
    party_name string
    party_address_line1 string
    party_address_line2 string
    party_address_line3 string
    party_address_line4 string
    party_address_line5 string
    party_province_name string
    party_country_code string
    party_postal_code string
    contact_language_code string
    contact_name string
    contact_address_line1 string
    contact_address_line2 string
    contact_address_line3 string
    contact_province_name string
    contact_country_code string
    contact_postal_code string
    current_owner_legal_name string
    agent_number int
"""

CIPO_CLASSIFICATION_COLUMNS = """
    application_number bigint
    classification_kind_code string
    nice_classification_code tinyint
"""

OPPOSITION_CASE_COLUMNS = """
    application_number bigint
    opposition_case_number bigint
    opposition_case_type_english_name string
    opposition_case_type_french_name string
    opposition_date date
    wipo_opposition_case_status string
    opposition_wipo_status_date date
    wipo_opposition_status_category tinyint
    opposition_case_status_code tinyint
    cipo_opposition_status_date date
    contact_name_of_defendant string
    contact_language_code_of_defendant string
    contact_address_line_1_of_defendant string
    contact_address_line_2_of_defendant string
    contact_address_line_3_of_defendant string
    contact_province_name_of_defendant string
    contact_country_code_of_defendant string
    contact_postal_code_of_defendant string
    agent_name_of_defendant string
    agent_language_code_of_defendant string
    agent_address_line_1_of_defendant string
    agent_address_line_2_of_defendant string
    agent_address_line_3_of_defendant string
    agent_province_name_of_defendant string
    agent_country_code_of_defendant string
    agent_postal_code_of_defendant string
    plaintiff_name string
    plaintiff_legal_name string
    plaintiff_language_code string
    plaintiff_address_line_1 string
    plaintiff_address_line_2 string
    plaintiff_address_line_3 string
    plaintiff_country_code string
    contact_name_of_plaintiff string
    contact_language_code_of_plaintiff string
    contact_address_line_1_of_plaintiff string
    contact_address_line_2_of_plaintiff string
    contact_address_line_3_of_plaintiff string
    contact_province_name_of_plaintiff string
    contact_country_code_of_plaintiff string
    contact_postal_code_of_plaintiff string
    agent_number_of_plaintiff int
    agent_name_of_plaintiff string
    agent_language_code_of_plaintiff string
    agent_address_line_1_of_plaintiff string
    agent_address_line_2_of_plaintiff string
    agent_address_line_3_of_plaintiff string
    agent_province_name_of_plaintiff string
    agent_country_code_of_plaintiff string
    agent_postal_code_of_plaintiff string
"""


def _struct(columns: str) -> T.StructType:
    fields = []
    for line in columns.strip().splitlines():
        name, type_name = line.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


@dataclass(frozen=True)
class Dataset:
    """One extract of a snapshot: its table name and its positional schema."""

    name: str
    schema: T.StructType

    @property
    def file_prefix(self) -> str:
        """Extract files of this dataset are named ``TM_<name>_<snapshot>...``."""
        return f"TM_{self.name}_"

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


APPLICATION_MAIN = Dataset("application_main", _struct(APPLICATION_MAIN_COLUMNS))
INTERESTED_PARTY = Dataset("interested_party", _struct(INTERESTED_PARTY_COLUMNS))
CIPO_CLASSIFICATION = Dataset("cipo_classification", _struct(CIPO_CLASSIFICATION_COLUMNS))
OPPOSITION_CASE = Dataset("opposition_case", _struct(OPPOSITION_CASE_COLUMNS))

DATASETS = (APPLICATION_MAIN, INTERESTED_PARTY, CIPO_CLASSIFICATION, OPPOSITION_CASE)
DATASET_BY_NAME = {d.name: d for d in DATASETS}

# Code tables: (table, code column, description column). Codes are tinyint.
CODE_TABLES = {
    "wipo_status_codes": ("wipo_status_code", "wipo_status_description"),
    "cipo_status_codes": ("cipo_status_code", "cipo_status_description"),
    "party_type_codes": ("party_type_code", "party_type_description"),
    "nice_classification_codes": ("nice_classification_code", "nice_classification_description"),
}

# Status and role codes that carry meaning in the models.
WIPO_REGISTRATION_PUBLISHED = 7
CIPO_REGISTERED = 12
PARTY_REGISTRANT = 2
PARTY_CURRENT_OWNER = 10
# WIPO stages of an application still in examination.
WIPO_PENDING_CODES = (1, 2, 3, 4, 5, 6, 10, 11)
