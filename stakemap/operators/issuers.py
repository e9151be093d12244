"""Group symbols by issuer to identify companies listed under multiple symbols."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stakemap.functions.text import joined_words
from stakemap.functions.values import total
from stakemap.operators.components import with_component
from stakemap.operators.joins import null_safe_join
from stakemap.sources.scratch import materialize


def issuer_groups(holdings: DataFrame) -> DataFrame:
    """Return each symbol with its issuer's smallest symbol, symbol count and total weight.

    Symbols share an issuer if any of their rows match on country and name, ignoring the name's
    case, spacing and punctuation. Each symbol gets an edge only to the smallest one with that name.
    """
    holdings_with_symbol = holdings.where("symbol IS NOT NULL")
    listings = materialize(
        holdings_with_symbol.select(
            "symbol", joined_words("longname", "").alias("name"), "country", "weight"
        )
    )
    shared_names = (
        listings.where("name IS NOT NULL")
        .groupBy("name", "country")
        .agg(F.min("symbol").alias("smallest"), F.max("symbol").alias("largest"))
        .where("smallest != largest")
    )
    edges = null_safe_join(listings, shared_names, ["name", "country"]).selectExpr(
        "symbol AS a", "smallest AS b"
    )
    weights = listings.groupBy("symbol").agg(F.sum("weight").alias("weight"))
    symbols = materialize(with_component(weights, "symbol", edges))
    issuers = symbols.groupBy("component").agg(
        F.min("symbol").alias("issuer_symbol"),
        count("*").alias("num_symbols"),
        total("weight").alias("issuer_weight"),
    )
    return null_safe_join(symbols, issuers, ["component"]).drop("weight", "component")
