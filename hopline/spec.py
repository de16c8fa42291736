"""Pipeline settings for the brewery directory and the layered refresh.

Everything the jobs need to know about the data model lives here as plain
values, so a different directory with the same layering only needs a new
``PipelineSpec``.
"""

from __future__ import annotations

from dataclasses import dataclass

# Source field -> silver column, in the order silver keeps them.  Only ``id``
# is really renamed; every other raw field keeps its name.
BREWERY_COLUMN_MAP: tuple[tuple[str, str], ...] = (
    ("id", "id_brewery"),
    ("name", "name"),
    ("brewery_type", "brewery_type"),
    ("address_1", "address_1"),
    ("address_2", "address_2"),
    ("address_3", "address_3"),
    ("city", "city"),
    ("state_province", "state_province"),
    ("postal_code", "postal_code"),
    ("country", "country"),
    ("longitude", "longitude"),
    ("latitude", "latitude"),
    ("phone", "phone"),
    ("website_url", "website_url"),
    ("street", "street"),
)

# The 16 fields one record of the directory API carries, in API order.
API_FIELDS: tuple[str, ...] = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)

COORDINATE_FIELDS: tuple[str, ...] = ("longitude", "latitude")

# Keys of the published question: breweries per place and type.
GOLD_KEYS: tuple[str, ...] = ("country", "state_province", "city", "brewery_type")
GOLD_COUNT = "total_breweries"

PARTITION_COLUMN = "country_value"
PARTITION_SOURCE = "country"

# Configured page size and pacing of the directory API.
PAGE_SIZE = 200
PAGE_PAUSE_SECONDS = 0.3


@dataclass(frozen=True)
class PipelineSpec:
    """Names and rules of one layered refresh; the brewery preset is the default."""

    column_map: tuple[tuple[str, str], ...] = BREWERY_COLUMN_MAP
    api_fields: tuple[str, ...] = API_FIELDS
    numeric_fill_columns: tuple[str, ...] = COORDINATE_FIELDS
    normalised_column: str = "country"
    group_keys: tuple[str, ...] = GOLD_KEYS
    count_column: str = GOLD_COUNT
    partition_column: str = PARTITION_COLUMN
    partition_source: str = PARTITION_SOURCE
    page_size: int = PAGE_SIZE
    page_pause_seconds: float = PAGE_PAUSE_SECONDS

    @property
    def source_columns(self) -> list[str]:
        return [s for s, _ in self.column_map]

    @property
    def silver_columns(self) -> list[str]:
        return [t for _, t in self.column_map]


BREWERIES = PipelineSpec()
