"""Customer overlap across businesses, by year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from cuadre.operators.sets import intersect_groups
from cuadre.sources.inputs import Inputs

OVERLAPS = {
    "cards_rentals": ("cards", "rentals"),
    "cards_library": ("cards", "library"),
    "rentals_library": ("rentals", "library"),
    "all_three": ("cards", "rentals", "library"),
}


def find_shared_customers(
    cards: DataFrame, properties: DataFrame, loans: DataFrame
) -> DataFrame:
    """Return the distinct (customer, year) pairs in each overlap, using null-safe equality."""

    def select_customer_years(
        df: DataFrame, id_column: str, date_column: str
    ) -> DataFrame:
        return df.select(
            col(id_column).alias("numrun"), year(date_column).alias("activity_year")
        )

    activity_by_business = {
        "cards": select_customer_years(cards, "numrun", "fecha_solic_tarjeta"),
        "rentals": select_customer_years(properties, "numrun_cli", "fecini_arriendo"),
        "library": select_customer_years(loans, "alumnoid", "fecha_inicio"),
    }
    return intersect_groups(activity_by_business, OVERLAPS, "overlap")


def shared_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with two or more of a card application, new lease and book loan in a year."""
    inputs = Inputs(spark, data_dir)
    return find_shared_customers(inputs.cards, inputs.properties, inputs.loans)
