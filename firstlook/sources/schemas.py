"""Schemas for the rental, crime, epidemic and share-price datasets."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from firstlook.functions.sql import quote


@dataclass(frozen=True)
class Layout:
    """A table schema: column names, their SQL types, and the required columns."""

    types: Mapping[str, str]
    required: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return list(self.types)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(
            f"{quote(name)} {data_type}" for name, data_type in self.types.items()
        )

    def after(self, **leading_types: str) -> "Layout":
        """Return a new layout with extra columns, given as ``name=type``, prepended."""
        if conflicts := sorted(leading_types.keys() & self.types.keys()):
            raise ValueError(f"the column names {conflicts} are reserved")
        return Layout({**leading_types, **self.types}, self.required)


LISTINGS = Layout(
    {
        "id": "bigint",
        "name": "string",
        "host_id": "bigint",
        "host_name": "string",
        "neighbourhood_group": "string",
        "neighbourhood": "string",
        "latitude": "double",
        "longitude": "double",
        "room_type": "string",
        "price": "bigint",
        "minimum_nights": "bigint",
        "number_of_reviews": "bigint",
        "last_review": "string",
        "reviews_per_month": "double",
        "calculated_host_listings_count": "bigint",
        "availability_365": "bigint",
    },
    required=("id",),
)

LISTING_FILES = Layout({**LISTINGS.types, "last_review": "date"}, LISTINGS.required)

# Numeric listing columns, excluding ids and coordinates.
LISTING_MEASURES = (
    "price",
    "minimum_nights",
    "number_of_reviews",
    "reviews_per_month",
    "calculated_host_listings_count",
    "availability_365",
)

# Source column names of the monthly counts that the crime analyses reference directly.
HOMICIDES = "hom_doloso"
UNINTENTIONAL_HOMICIDES = "hom_culposo"
POLICE_KILLINGS = "hom_por_interv_policial"
VEHICLES_ROBBED = "roubo_veiculo"
VEHICLES_STOLEN = "furto_veiculos"
VEHICLES_RECOVERED = "recuperacao_veiculos"
TRANSIT_ROBBERIES = "roubo_em_coletivo"

# The remaining count columns, grouped by offence category.
_OTHER_OFFENCES = {
    "roubo": "pedestre loja casa carga celular banco bicicleta taxi farmacia posto",
    "furto": "pedestre loja casa carga celular bicicleta cabos bagagem obra escola",
    "lesao": "leve grave transito domestica",
    "fraude": "cartao cheque internet seguro documento",
    "apreensao": "armas drogas municao mercadoria",
    "prisao": "flagrante mandado recaptura",
    "dano": "publico privado ambiental incendio",
    "registro": "ameaca extorsao sequestro desaparecido invasao desordem pirataria",
}

VEHICLE_COUNTS = (VEHICLES_ROBBED, VEHICLES_STOLEN, VEHICLES_RECOVERED)

CRIME_COUNTS = (
    HOMICIDES,
    UNINTENTIONAL_HOMICIDES,
    POLICE_KILLINGS,
    *VEHICLE_COUNTS,
    TRANSIT_ROBBERIES,
    *(
        f"{category}_{kind}"
        for category, kinds in _OTHER_OFFENCES.items()
        for kind in kinds.split()
    ),
)

# Police area, year and month.
CRIME_KEY = ("area_id", "vano", "mes")

CRIME_MONTHS = Layout(dict.fromkeys((*CRIME_KEY, *CRIME_COUNTS), "bigint"), CRIME_KEY)

# Each crime file covers a single area, so there is no area column.
CRIME_FILES = Layout(
    dict.fromkeys(("vano", "mes", *CRIME_COUNTS), "bigint"), ("vano", "mes")
)

EPIDEMIC_KEY = ("location", "date")

EPIDEMIC_MEASURES = ("total_cases", "new_cases", "total_deaths", "new_deaths")

# Location value of the aggregate rows that the publisher stores alongside the detail rows.
WORLD = "World"

# The last day of the stored export. The update feed starts on the day after.
EXPORT_DATE = date(2020, 7, 20)

EPIDEMIC_DAYS = Layout(
    {
        "iso_code": "string",
        "location": "string",
        "date": "date",
        **dict.fromkeys(EPIDEMIC_MEASURES, "double"),
    },
    EPIDEMIC_KEY,
)

EPIDEMIC_UPDATES = Layout(
    {
        "update_id": "bigint",
        "published_at": "timestamp_ntz",
        "withdrawn": "boolean",
        **EPIDEMIC_DAYS.types,
        "date": "string",
    },
    required=("update_id", "published_at", "withdrawn"),
)

SHARE_PRICE_FILES = Layout(
    {
        "Date": "date",
        **dict.fromkeys(("Open", "High", "Low", "Close", "Adj Close"), "double"),
        "Volume": "bigint",
    },
    required=("Date",),
)
