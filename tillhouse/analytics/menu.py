"""Sales analytics for the menu's products, recipes and ingredients.

Order lines are first aggregated by catalogue and date keys, which bounds every window partition.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    element_at,
    lag,
    lit,
    median,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.functions.amounts import percent, ratio, sum_or_zero
from tillhouse.functions.dates import SEASONS, YEAR_MONTH, year_month
from tillhouse.functions.text import ingredient_list
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import join_ingredients, join_order_lines
from tillhouse.operators.reports import BEST_SELLERS
from tillhouse.operators.similarity import similarity_links
from tillhouse.operators.skew import with_group_summary
from tillhouse.sources.scratch import stage

# The 95th percentile of the chi-square distribution with three degrees of freedom.
CHI_SQUARE_CRITICAL_VALUE = 7.815

# The Jaccard similarity of ingredient sets required to link two recipes into a family.
FAMILY_SIMILARITY_THRESHOLD = Fraction(3, 5)


def top_products_by_category_month(fact: DataFrame, k: int = BEST_SELLERS) -> DataFrame:
    """Return the top `k` products by units per category and month, breaking ties by product id."""
    group_cols = ["category", *YEAR_MONTH]
    rank_window = Window.partitionBy(*group_cols).orderBy(desc("units"), "product_id")
    return (
        fact.dropna(subset=["category", "order_date", "quantity"])
        .groupBy("category", *year_month(), "product_id")
        .agg(F.sum("quantity").alias("units"))
        .select(
            *group_cols,
            row_number().over(rank_window).alias("sales_rank"),
            "product_id",
            "units",
        )
        .filter(col("sales_rank") <= k)
    )


def ingredient_share_by_month(fact: DataFrame, product_types: DataFrame) -> DataFrame:
    """Return each ingredient's monthly line count, units and percentage of the month's units.

    Sales are aggregated per recipe before ingredients are exploded, to avoid line-level fan-out.
    """
    recipe_totals = (
        fact.groupBy("product_type_id", *year_month())
        .agg(count("*").alias("line_count"), F.sum("quantity").alias("units"))
        .withColumn("month_units", F.sum("units").over(Window.partitionBy(*YEAR_MONTH)))
    )
    return (
        join_ingredients(recipe_totals, product_types)
        .groupBy("ingredient", *YEAR_MONTH)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
            percent(F.sum("units"), F.max("month_units")).alias("pct_of_units"),
        )
    )


def keyword_preference_by_month(fact: DataFrame) -> DataFrame:
    """Compare keyword recipes' monthly share of units with their share of the recipes sold.

    A small share of units may only mean that few recipes have the keyword. `preference_index` is
    below 1 if keyword recipes sell less than the average recipe. The two medians give the same
    comparison but are robust to outliers. Only recipes with positive units are included.
    """
    has_keyword = col("has_keyword") == 1
    units = col("units")
    return (
        fact.dropna(subset=["order_date", "product_type_id"])
        .groupBy(*year_month(), "product_type_id", "has_keyword")
        .agg(F.sum("quantity").alias("units"))
        .filter(units > 0)
        .groupBy(*YEAR_MONTH)
        .agg(
            count("*").alias("recipe_count"),
            percent(count_if(has_keyword), count("*")).alias("pct_of_recipes"),
            percent(sum_or_zero(when(has_keyword, units)), F.sum(units)).alias(
                "pct_of_units"
            ),
            median(when(has_keyword, units)).alias("median_units_with"),
            median(when(~has_keyword, units)).alias("median_units_without"),
        )
        .withColumn("preference_index", ratio("pct_of_units", "pct_of_recipes"))
    )


def product_sales_gaps(
    headers: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each product's selling days, longest streak and gap, and days since its last sale."""
    product_window = Window.partitionBy("product_id").orderBy("order_date")
    gap_days = datediff("order_date", lag("order_date").over(product_window)) - 1
    streak_start = F.max(when(~col("gap").eqNullSafe(0), col("order_date"))).over(
        product_window
    )
    sales_history = (
        join_order_lines(
            headers.dropna(subset="order_date"), lines.filter(col("quantity") > 0)
        )
        .select("product_id", "order_date")
        .distinct()
        .withColumn("gap", gap_days)
        .withColumn("streak", datediff("order_date", streak_start) + 1)
        .groupBy("product_id")
        .agg(
            count("*").cast("int").alias("selling_days"),
            F.min("order_date").alias("first_sold"),
            F.max("order_date").alias("last_sold"),
            F.max("streak").alias("longest_streak"),
            zeroifnull(F.max("gap")).alias("longest_gap"),
        )
    )
    latest_order_date = headers.agg(F.max("order_date")).scalar()
    return (
        products.select("product_id")
        .join(sales_history, "product_id", "left")
        .fillna(0, ["selling_days"])
        .withColumn("idle_days", datediff(latest_order_date, "last_sold"))
    )


def season_preference_test(fact: DataFrame) -> DataFrame:
    """Run a chi-square test of each product name's lines per season against the overall shares."""
    seasons = sorted(SEASONS)
    observed = stage(
        fact.dropna(subset=["name", "order_date"])
        .groupBy("name")
        .agg(
            count("*").alias("line_count"),
            *(count_if(col("season") == name).alias(name) for name in seasons),
        )
    )
    overall = observed.agg(
        struct(*(F.sum(c).alias(c) for c in ["line_count", *seasons]))
    )

    def chi_square_term(season: str) -> Column:
        expected = col("line_count") * (
            col(f"overall.{season}") / col("overall.line_count")
        )
        return zeroifnull(try_divide((col(season) - expected) ** 2, expected))

    # Use a single division per share so floating-point error cannot break ties between seasons.
    shares = array(*(try_divide(name, f"overall.{name}") for name in seasons))
    peak_share = array_max(shares)
    peak_season = element_at(
        lit(seasons), array_position(shares, peak_share).cast("int")
    )
    return (
        observed.withColumn("overall", overall.scalar())
        .select(
            col("name").alias("product_name"),
            "line_count",
            sum(chi_square_term(name) for name in seasons).alias("chi_square"),
            peak_season.alias("peak_season"),
            (peak_share * col("overall.line_count") / col("line_count")).alias(
                "peak_index"
            ),
        )
        .withColumn("seasonal", col("chi_square") > CHI_SQUARE_CRITICAL_VALUE)
    )


def recipe_families(
    fact: DataFrame,
    product_types: DataFrame,
    threshold: Fraction = FAMILY_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Group recipes into connected components by ingredient similarity and sum their units."""
    recipes = product_types.select(
        col("product_type_id").alias("id"),
        ingredient_list("ingredients").alias("members"),
    )
    families = connected_components(similarity_links(recipes, threshold))
    recipe_units = fact.groupBy("product_type_id").agg(F.sum("quantity").alias("units"))
    members = stage(
        product_types.join(families, col("product_type_id") == col("node"), "left")
        .join(recipe_units, "product_type_id", "left")
        .select(
            "product_type_id",
            coalesce("component", "product_type_id").alias("family_id"),
            zeroifnull("units").alias("units"),
        )
    )
    family_aggs = [
        count("*").alias("family_size"),
        F.sum("units").alias("family_units"),
    ]
    return with_group_summary(
        members, "family_id", ["product_type_id"], family_aggs
    ).select("product_type_id", "family_id", "family_size", "units", "family_units")
