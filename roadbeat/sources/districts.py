"""District lookup tables built from a list of names instead of read from storage."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from roadbeat.schema import TABLE_SCHEMAS

# The 39 districts of Istanbul, in Turkish alphabetical order and spelled as in postal addresses.
ISTANBUL_DISTRICTS = (
    "Adalar/İstanbul, Türkiye",
    "Arnavutköy/İstanbul, Türkiye",
    "Ataşehir/İstanbul, Türkiye",
    "Avcılar/İstanbul, Türkiye",
    "Bağcılar/İstanbul, Türkiye",
    "Bahçelievler/İstanbul, Türkiye",
    "Bakırköy/İstanbul, Türkiye",
    "Başakşehir/İstanbul, Türkiye",
    "Bayrampaşa/İstanbul, Türkiye",
    "Beşiktaş/İstanbul, Türkiye",
    "Beykoz/İstanbul, Türkiye",
    "Beylikdüzü/İstanbul, Türkiye",
    "Beyoğlu/İstanbul, Türkiye",
    "Büyükçekmece/İstanbul, Türkiye",
    "Çatalca/İstanbul, Türkiye",
    "Çekmeköy/İstanbul, Türkiye",
    "Esenler/İstanbul, Türkiye",
    "Esenyurt/İstanbul, Türkiye",
    "Eyüpsultan/İstanbul, Türkiye",
    "Fatih/İstanbul, Türkiye",
    "Gaziosmanpaşa/İstanbul, Türkiye",
    "Güngören/İstanbul, Türkiye",
    "Kadıköy/İstanbul, Türkiye",
    "Kâğıthane/İstanbul, Türkiye",
    "Kartal/İstanbul, Türkiye",
    "Küçükçekmece/İstanbul, Türkiye",
    "Maltepe/İstanbul, Türkiye",
    "Pendik/İstanbul, Türkiye",
    "Sancaktepe/İstanbul, Türkiye",
    "Sarıyer/İstanbul, Türkiye",
    "Silivri/İstanbul, Türkiye",
    "Sultanbeyli/İstanbul, Türkiye",
    "Sultangazi/İstanbul, Türkiye",
    "Şile/İstanbul, Türkiye",
    "Şişli/İstanbul, Türkiye",
    "Tuzla/İstanbul, Türkiye",
    "Ümraniye/İstanbul, Türkiye",
    "Üsküdar/İstanbul, Türkiye",
    "Zeytinburnu/İstanbul, Türkiye",
)


def create_districts_table(
    spark: SparkSession, districts: Iterable[str] = ISTANBUL_DISTRICTS
) -> DataFrame:
    """Create a deduplicated `districts` table from strings of the form `Name/City, Country`."""
    rows = [(district,) for district in dict.fromkeys(districts)]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["districts"])
