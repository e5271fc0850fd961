"""Product recommendations from what all buyers ordered.

The model is a linear one over the catalog: a product's score for a buyer is the sum of its weights
towards the products that the buyer has. The weights that best predict each product from the
others follow in closed form from how many buyers share each pair of products. So training
needs one aggregate over all purchases and one matrix of catalog size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The weight matrix is solved on the driver and sent to every task: 5000 products make 200 MB.
MOST_PRODUCTS = 5000


def purchases(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders of catalog products by known buyers: ``user_id, product_id, timestamp``."""
    catalog = products.select("product_id", F.col("product_id").cast("string").alias("pid"))
    bought = orders.where("user_id is not null").select("user_id", F.col("product_id").alias("pid"), "timestamp")
    return bought.join(catalog, "pid").select("user_id", "product_id", "timestamp")


def baskets(bought: DataFrame) -> DataFrame:
    """Distinct products of each buyer, at most the whole catalog."""
    return bought.groupBy("user_id").agg(F.sort_array(F.collect_set("product_id")).alias("bought"))


class PreferenceModel:
    """Weights between products, and how many buyers each product has."""

    def __init__(self, catalog: list[int], weights: np.ndarray, buyers: np.ndarray):
        self.catalog, self.weights, self.buyers = np.array(catalog, np.int64), weights, buyers

    def preferences(self, bought: list[int]) -> np.ndarray:
        """Score of every catalog product for a buyer of these products."""
        return self.weights[np.searchsorted(self.catalog, bought)].sum(axis=0)

    def popularity(self, bought: list[int]) -> np.ndarray:
        """The same for everybody: how many buyers a product has."""
        return self.buyers


def inverted(matrix: np.ndarray) -> np.ndarray:
    """Inverse of a symmetric positive definite matrix by sweeping its rows.

    Plain array operations: the threads of the linear algebra library can lock up in a process that
    has started a JVM.
    """
    a = matrix.copy()
    for k in range(len(a)):
        pivot, column = a[k, k], a[:, k].copy()
        row = a[k] / pivot
        a -= column[:, None] * row
        a[k], a[:, k] = row, -column / pivot
        a[k, k] = 1 / pivot
    return a


def fit_preferences(held: DataFrame, products: DataFrame, damping: float = 3000.0) -> PreferenceModel:
    """Learn from the baskets of all buyers; ``damping`` holds back weights that few buyers support."""
    catalog = sorted(row[0] for row in products.select("product_id").distinct().limit(MOST_PRODUCTS + 1).collect())
    if len(catalog) > MOST_PRODUCTS:
        raise ValueError(f"more than {MOST_PRODUCTS} products: recommend within categories")
    pairs = (held.select(F.explode("bought").alias("a"), "bought").select("a", F.explode("bought").alias("b"))
             .groupBy("a", "b").count().toPandas())
    shared = np.zeros((len(catalog), len(catalog)))
    shared[np.searchsorted(catalog, pairs["a"]), np.searchsorted(catalog, pairs["b"])] = pairs["count"]
    inverse = inverted(shared + damping * np.eye(len(catalog)))
    weights = -inverse / np.diag(inverse)
    np.fill_diagonal(weights, 0)
    return PreferenceModel(catalog, weights, np.diag(shared).copy())


def recommend(held: DataFrame, model: PreferenceModel, k: int = 10, popular: bool = False) -> DataFrame:
    """The ``k`` products with the highest scores that each buyer does not have yet; ties: the smaller id.

    ``popular`` ranks by number of buyers instead, for comparison.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            users, ranks, items, scores = [], [], [], []
            for user, bought in zip(batch["user_id"].to_pylist(), batch["bought"].to_pylist(), strict=True):
                score = (model.popularity if popular else model.preferences)(bought).astype(float)
                order = np.argsort(-score, kind="stable")
                order = order[~np.isin(model.catalog[order], bought)][:k]
                users += [user] * len(order)
                ranks += range(1, len(order) + 1)
                items += model.catalog[order].tolist()
                scores += score[order].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(users, pa.string()), pa.array(ranks, pa.int32()), pa.array(items, pa.int64()),
                                              pa.array(scores, pa.float64())], ["user_id", "rank", "product_id", "score"])
    return held.mapInArrow(run, "user_id string, rank int, product_id long, score double")


def hit_rates(bought: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """How often the ``k`` recommendations hold the product that a buyer ordered last, against plain popularity.

    Each buyer's last new product is held out if they had another before; the models see only the rest.
    """
    first = bought.groupBy("user_id", "product_id").agg(F.min("timestamp").alias("since"))
    # A buyer has at most one row for each catalog product here.
    last = Window.partitionBy("user_id").orderBy(F.desc("since"), F.desc("product_id"))
    marked = first.select("user_id", "product_id", F.row_number().over(last).alias("place"),
                          F.count(F.lit(1)).over(Window.partitionBy("user_id")).alias("n"))
    held_out = marked.where("place = 1 and n > 1").select("user_id", "product_id")
    known = baskets(marked.where("place > 1 or n = 1"))
    model = fit_preferences(known, products)
    rates = []
    for name, popular in (("preferences", False), ("popularity", True)):
        found = recommend(known, model, k, popular).select("user_id", "product_id", "rank")
        rates.append(held_out.join(found, ["user_id", "product_id"], "left")
                     .agg(F.count(F.lit(1)).alias("buyers"), F.count("rank").alias("hits"))
                     .select(F.lit(name).alias("model"), "*", F.try_divide("hits", "buyers").alias("hit_rate")))
    return rates[0].unionByName(rates[1])
