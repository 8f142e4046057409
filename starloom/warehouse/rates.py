"""USD to BRL exchange rates: published bulletins and the effective daily rates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.operators.asof import forward_fill_daily
from starloom.sources.schemas import BULLETINS
from starloom.sources.tables import Sources


def read_source_bulletins(sources: Sources) -> DataFrame:
    """Read the closing rate bulletins, one row per publication date."""
    return sources.read(BULLETINS).selectExpr(
        "data_cotacao AS rate_date",
        "cotacao_compra AS buy_rate",
        "cotacao_venda AS sell_rate",
    )


def daily_rates(bulletins: DataFrame) -> DataFrame:
    """Forward-fill the rates for every day from the first bulletin to the last.

    Orders are also placed on weekends and holidays. With a row for every day, currency
    conversion is an equi-join instead of an as-of join.
    """
    published_rates = bulletins.withColumnRenamed("rate_date", "bulletin_date")
    return forward_fill_daily(
        published_rates, observed_on="bulletin_date", day="rate_date"
    )


def source_rates(sources: Sources) -> DataFrame:
    """Derive daily rates from the source bulletins."""
    return daily_rates(read_source_bulletins(sources))


def merge_bulletins(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming bulletins by date, labelling each row inserted, updated or unchanged."""
    rates_expr = "struct(buy_rate, sell_rate)"
    old_rates = existing.selectExpr("rate_date", f"{rates_expr} AS old")
    new_rates = incoming.selectExpr("rate_date", f"{rates_expr} AS new")
    return old_rates.join(new_rates, "rate_date", "full").selectExpr(
        "rate_date",
        "coalesce(new, old).buy_rate AS buy_rate",
        "coalesce(new, old).sell_rate AS sell_rate",
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new <> old THEN 'updated' "
        "ELSE 'unchanged' END AS outcome",
    )
