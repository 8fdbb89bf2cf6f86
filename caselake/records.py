"""Case record definitions: source feed field names and the schema in each lake zone."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PUBLICATION_DATE = "fecha_reporte_web"
NOTIFICATION_DATE = "fecha_de_notificaci_n"
DIAGNOSIS_DATE = "fecha_diagnostico"
RECOVERY_DATE = "fecha_recuperado"
DEATH_DATE = "fecha_muerte"
DATE_FIELDS = (
    PUBLICATION_DATE,
    NOTIFICATION_DATE,
    DIAGNOSIS_DATE,
    RECOVERY_DATE,
    DEATH_DATE,
)

DEPARTMENT = "departamento_nom"
MUNICIPALITY_CODE = "ciudad_municipio"
MUNICIPALITY_NAME = "ciudad_municipio_nom"
INFECTION_SOURCE = "fuente_tipo_contagio"

# Case attributes. Two records that match on these fields represent the same case state.
STATE_FIELDS = (
    *DATE_FIELDS,
    "edad",
    DEPARTMENT,
    MUNICIPALITY_CODE,
    MUNICIPALITY_NAME,
    "estado",
    "sexo",
    INFECTION_SOURCE,
    "recuperado",
)
CONTENT_FIELDS = (*STATE_FIELDS, "observaciones")
FEED_FIELDS = ("case_id", *CONTENT_FIELDS)

# The ingestion run timestamp and the record's position in that run. These columns order the
# records of a case, and rows that match on both are duplicates.
ARRIVAL_ORDER = ("run_ts", "record_no")
RAW_COLUMNS = (*FEED_FIELDS, *ARRIVAL_ORDER)

PROCESSED_AT = "proceso_etl_timestamp"
YEAR = "año"
ASCII_YEAR = "anio"
MONTH_PARTITION = (YEAR, "mes")

UNKNOWN_STATUS = "SIN INFORMACIÓN"
MIN_AGE = 0
MAX_AGE = 120

# Values of `recuperado` once trimmed and upper-cased. DECEASED_STATUS is also a value of `estado`.
ACTIVE_STATUS = "ACTIVO"
RECOVERED_STATUS = "RECUPERADO"
DECEASED_STATUS = "FALLECIDO"

TRUSTED_COLUMNS = (*RAW_COLUMNS, PROCESSED_AT, *MONTH_PARTITION, "dia")
_TRUSTED_TYPES = {
    **dict.fromkeys(("case_id", "record_no"), LongType()),
    **dict.fromkeys((*DATE_FIELDS, "run_ts", PROCESSED_AT), TimestampNTZType()),
    **dict.fromkeys(("edad", *MONTH_PARTITION, "dia"), IntegerType()),
}
TRUSTED_SCHEMA = StructType(
    [
        StructField(name, _TRUSTED_TYPES.get(name, StringType()))
        for name in TRUSTED_COLUMNS
    ]
)


def with_ascii_year(df: DataFrame) -> DataFrame:
    """Rename `año` to `anio`, for databases and tools that need ASCII column names."""
    return df.withColumnRenamed(YEAR, ASCII_YEAR)
