"""Costs beyond the sales fact: full-cost margins, first-in-first-out cost of sales, values out of range."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lucro.functions.money import dec, per_rate, rounded, to_dec
from lucro.operators.running import running_total
from lucro.plans.sales import distinct_lines

EXTRA_COSTS = ("tax", "courier", "import")


def full_cost_margin(mart: DataFrame, import_costs: DataFrame, extra_costs: Collection[str] = EXTRA_COSTS) -> DataFrame:
    """Line margins after costs that the fact's total leaves out.

    ``extra_costs`` chooses among the order's tax, its courier cost and the
    product's import charges (``import_costs`` holds them per unit).  The sum
    stays unrounded until each column is rounded once.
    """
    unknown = set(extra_costs) - set(EXTRA_COSTS)
    if unknown:
        raise ValueError(f"unknown extra costs: {sorted(unknown)}")
    per_unit = F.coalesce("import_cost_per_unit_usd", F.lit(0)).cast(dec(16, 4))
    parts = {
        "tax": per_rate(F.col("tax_local"), F.col("fx_rate")),
        "courier": per_rate(F.col("courier_local"), F.col("fx_rate")),
        "import": (F.col("quantity") * per_unit).cast(dec(24, 6)),
    }
    extra = sum((parts[name] for name in EXTRA_COSTS if name in extra_costs), F.lit(0)).cast(dec(34, 16))
    lines = mart.join(import_costs.select("product_code", "import_cost_per_unit_usd"), "product_code", "left")
    margin = (F.col("margin_usd") - extra).cast(dec(34, 16))
    percent = F.try_divide(margin * F.lit(100).cast(dec(3, 0)), F.col("revenue_usd"))
    own_percent = F.col("margin_pct") if not extra_costs else F.coalesce(percent, F.lit(0))
    return lines.select(
        "line_id", "order_code", "product_code", "revenue_usd",
        rounded(extra, 4, 26).alias("extra_costs_usd"),
        rounded(F.col("total_cost_usd") + extra, 4, 26).alias("total_cost_usd"),
        rounded(margin, 4, 26).alias("margin_usd"),
        rounded(own_percent, 2, 30).alias("margin_pct"),
    )


def fifo_cost_of_sales(order_lines: DataFrame, sale_orders: DataFrame, listings: DataFrame, import_lines: DataFrame) -> DataFrame:
    """Cost of each sale from the import lots it uses up, oldest lot first.

    Sales and lots of a product lie end to end on one line of units: a sale
    takes its units from the lots it overlaps there.  Both are cut into
    stretches of the product's mean lot size and joined by stretch, so a
    product with a large share of all sales spreads over many join keys and no
    sale meets lots far from it.
    """
    sales = (
        distinct_lines(order_lines, "listing_id", "quantity").where("quantity > 0")
        .join(sale_orders.select("order_id", "ordered_at"), "order_id")
        .join(listings.where("product_code is not null").select("listing_id", "product_code"), "listing_id")
        .select("line_id", "product_code", "ordered_at", "quantity", (F.col("quantity") * 100).cast("long").alias("size"))
    )
    lots = import_lines.where("arrived_on is not null and quantity > 0").select(
        "product_code", "arrived_on", "import_line_id", "unit_cost_usd", (F.col("quantity") * 100).cast("long").alias("size"))
    sold = running_total(sales, "product_code", ["ordered_at", "line_id"], "size", "start")
    bought = running_total(lots, "product_code", ["arrived_on", "import_line_id"], "size", "start")
    supply = lots.groupBy("product_code").agg(F.sum("size").alias("_all"), F.expr("ceil(sum(size) / count(*))").alias("_width"))

    def stretches(rows: DataFrame, side: str) -> DataFrame:
        met = rows.join(supply, "product_code").where("start < _all").withColumn("_end", F.expr("least(start + size, _all)"))
        cut = met.withColumn("_stretch", F.explode(F.expr("sequence(start div _width, (_end - 1) div _width)")))
        return cut.withColumn(f"{side}_from", F.expr("greatest(start, _stretch * _width)")).withColumn(
            f"{side}_to", F.expr("least(_end, (_stretch + 1) * _width)"))

    taken = stretches(sold, "sale").select("line_id", "product_code", "_stretch", "sale_from", "sale_to").join(
        stretches(bought, "lot").select("product_code", "_stretch", "lot_from", "lot_to", "unit_cost_usd"),
        ["product_code", "_stretch"],
    ).withColumn("_units", F.expr("least(sale_to, lot_to) - greatest(sale_from, lot_from)")).where("_units > 0")
    cost = F.col("_units").cast(dec(16, 0)) * F.col("unit_cost_usd")
    none = F.lit(0).cast("long")
    pieces = taken.select("line_id", "product_code", F.lit(None).cast(dec(14, 2)).alias("quantity"), "_units", cost.alias("_cost"))
    whole = sales.select("line_id", "product_code", "quantity", none.alias("_units"), F.lit(0).cast(dec(31, 4)).alias("_cost"))
    return whole.unionByName(pieces).groupBy("line_id", "product_code").agg(
        F.max("quantity").alias("quantity"), F.sum("_units").alias("_units"), F.sum("_cost").alias("_cost"),
    ).select(
        "line_id", "product_code", "quantity",
        (F.col("_units").cast(dec(16, 0)) * F.lit("0.01").cast(dec(3, 2))).cast(dec(14, 2)).alias("units_covered"),
        rounded(F.col("_cost").cast(dec(30, 4)) * F.lit("0.01").cast(dec(3, 2)), 4, 20).alias("cost_usd"),
    )


def check_decimal_ranges(lines: DataFrame) -> DataFrame:
    """Values of the sales fact that its column types cannot hold, one row each.

    ``lines`` are priced lines (:func:`lucro.plans.sales.price_lines`) whose
    courier cost is not yet cut to the fact's type.  Decimal columns not
    checked here copy extract columns of the same type or a narrower one, so
    they always fit.
    """
    has_cost = F.coalesce(F.col("units") != 0, F.lit(False)) & F.col("goods_usd").isNotNull()
    bought = F.when(has_cost, to_dec("goods_usd", 22, 4)).otherwise(F.lit(0))
    units = F.when(has_cost, to_dec("units", 16, 2)).otherwise(F.lit(1))
    product = bought * F.col("quantity")
    # 18 decimals where the goods' value leaves room for them, else what 38 digits hold.
    fine = F.try_divide(product.try_cast(dec(24, 6)), units)
    goods = F.coalesce(fine.cast(dec(38, 8)), F.try_divide(product, units).cast(dec(38, 8)))
    rate, subtotal = to_dec("rate", 14, 6), to_dec("subtotal_local", 16, 4)
    revenue, logistics = per_rate(subtotal, rate), per_rate(F.col("cost_local"), rate)
    kept = subtotal - to_dec("cost_local", 16, 4)
    exact = (kept - fine.try_cast(dec(26, 18)) * rate).try_cast(dec(32, 20))
    rough = kept - goods.try_cast(dec(30, 8)) * rate
    share = F.coalesce(F.try_divide(exact, subtotal).cast(dec(38, 10)), F.try_divide(rough, subtotal).cast(dec(38, 10)))
    percent = F.when(rate > 0, F.try_multiply(share, F.lit(100))).otherwise(F.lit(0))
    values = {
        "courier_local": (F.col("courier_local"), 4, 12),
        "revenue_usd": (revenue, 4, 12),
        "unit_cost_usd": (F.try_divide(bought, units), 4, 12),
        "logistics_usd": (logistics, 4, 12),
        "total_cost_usd": (goods + logistics, 4, 12),
        "margin_usd": (revenue - goods - logistics, 4, 12),
        "margin_pct": (percent, 2, 6),
    }
    checked = [
        F.struct(F.lit(name).alias("column_name"), F.round(value, places).cast(dec(38, 6)).alias("value"),
                 F.lit(10**digits).alias("_limit"))
        for name, (value, places, digits) in values.items()
    ]
    found = lines.where("rate is not null").select("line_id", "order_code", F.inline(F.array(*checked)))
    return found.where("abs(value) >= _limit").select("line_id", "column_name", "order_code", "value")
