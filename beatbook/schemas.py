"""Published dataset definitions, fixed input table schemas and crime categories."""

from collections.abc import Mapping
from dataclasses import dataclass

COORDINATE_TYPE = "decimal(9,6)"
COORDINATES = ("longitude", "latitude")

# The 14 categories under which crimes are published.
CRIME_TYPES = (
    "Anti-social behaviour",
    "Bicycle theft",
    "Burglary",
    "Criminal damage and arson",
    "Drugs",
    "Other crime",
    "Other theft",
    "Possession of weapons",
    "Public order",
    "Robbery",
    "Shoplifting",
    "Theft from the person",
    "Vehicle crime",
    "Violence and sexual offences",
)


@dataclass(frozen=True, eq=False)
class Dataset:
    """A type of published CSV file and the raw table it is loaded into."""

    name: str
    table: str
    file_marker: str
    headers: Mapping[str, str]
    required: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """The data column names. If the CSV has no month column, it is derived from the source folder."""
        return (
            tuple(self.headers) if "month" in self.headers else ("month", *self.headers)
        )

    @property
    def schema(self) -> str:
        """The raw table's DDL schema: row key, data columns, ingestion timestamp and source month."""
        column_defs = [
            f"{name} {COORDINATE_TYPE if name in COORDINATES else 'string'}"
            for name in self.columns
        ]
        return ", ".join(
            ["id bigint", *column_defs, "ingested_at timestamp", "source_month string"]
        )


# Each `headers` mapping goes from raw column name to source CSV header.
_INCIDENT_HEADERS = {
    "crime_id": "Crime ID",
    "month": "Month",
    "reported_by": "Reported by",
    "falls_within": "Falls within",
    "longitude": "Longitude",
    "latitude": "Latitude",
    "location": "Location",
    "lsoa_code": "LSOA code",
    "lsoa_name": "LSOA name",
}

CRIMES = Dataset(
    name="street",
    table="raw_crimes",
    file_marker="street",
    headers={
        **_INCIDENT_HEADERS,
        "crime_type": "Crime type",
        "last_outcome_category": "Last outcome category",
        "context": "Context",
    },
    required=("month", "reported_by", "falls_within", "crime_type"),
)

OUTCOMES = Dataset(
    name="outcomes",
    table="raw_outcomes",
    file_marker="outcomes",
    headers={**_INCIDENT_HEADERS, "outcome_type": "Outcome type"},
    required=("month", "reported_by", "falls_within"),
)

SEARCHES = Dataset(
    name="stop_and_search",
    table="raw_stop_and_search",
    file_marker="stop-and-search",
    headers={
        "type": "Type",
        "date": "Date",
        "part_of_policing_operation": "Part of a policing operation",
        "policing_operation": "Policing operation",
        "latitude": "Latitude",
        "longitude": "Longitude",
        "gender": "Gender",
        "age_range": "Age range",
        "self_defined_ethnicity": "Self-defined ethnicity",
        "officer_defined_ethnicity": "Officer-defined ethnicity",
        "legislation": "Legislation",
        "object_of_search": "Object of search",
        "outcome": "Outcome",
        "outcome_linked_to_object_of_search": "Outcome linked to object of search",
        "removal_of_more_than_outer_clothing": "Removal of more than just outer clothing",
    },
)

# In order of precedence: a file belongs to the first dataset whose marker is in its name.
DATASETS = (SEARCHES, CRIMES, OUTCOMES)

SEARCH_FLAGS = (
    "part_of_policing_operation",
    "outcome_linked_to_object_of_search",
    "removal_of_more_than_outer_clothing",
)

LOAD_LOG = "checklog"

TABLE_SCHEMAS = {
    **{dataset.table: dataset.schema for dataset in DATASETS},
    LOAD_LOG: "id bigint, crime_last_updated timestamp, status string, error_message string, checked_at timestamp",
    "release_files": "file_id bigint, release_date date, path string, content string",
    "release_archives": "archive_id bigint, release_date date, fetched_at timestamp, content binary",
    "release_polls": "poll_id bigint, polled_at timestamp, release_date date",
}
