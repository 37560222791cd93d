"""Judge URLs by host and path rules, and the rest by how they are spelt.

URLs that a rule accepts or rejects train two character models of variable
order. Other URLs are judged by the difference of their log-likelihoods per
character. The models are one array of fixed size, so scoring is a lookup on
each row and shuffles nothing. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import read_text_table

# Verdict, host and path of each rule. The longest rule that fits decides.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Symbols: 0 for the edge and anything else, then these characters; all digits are one symbol.
CHARACTERS = "abcdefghijklmnopqrstuvwxyz0/.-_?=&:#%+~@"
SIZE = len(CHARACTERS) + 1
# Weight, in counts, of the shorter context in each estimate.
BACKOFF = 4.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.instr(url, "://") + 3))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def deciding_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``(rule, verdict)`` of the longest fitting rule, or null. A rule fits its host and all its subdomains."""
    out = None
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r)):
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(rule_path))
        value = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        out = F.when(fits, value) if out is None else out.when(fits, value)
    return out


def symbols(url: Column) -> Column:
    """A URL as an array of symbol numbers, with two edges before it and one behind."""
    plain = F.regexp_replace(F.translate(F.coalesce(url, F.lit("")), UPPER, LOWER), "[0-9]", "0")
    places = F.transform(F.split(plain, ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(CHARACTERS), c)))
    return F.concat(F.array(F.lit(0), F.lit(0)), places, F.array(F.lit(0)))


def trigrams(codes: Column) -> Column:
    """Each symbol with the two before it, as one number below ``SIZE`` cubed."""
    return F.transform(F.sequence(F.lit(2), F.size(codes) - 1), lambda i: (
        F.get(codes, i - 2) * SIZE + F.get(codes, i - 1)) * SIZE + F.get(codes, i))


def likelihood_ratios(urls: DataFrame) -> DataFrame:
    """One row with ``ratios``: for each trigram, log P(accepted) - log P(rejected).

    ``urls`` has ``codes`` and ``accepted``. Each probability mixes in the one
    of the next shorter context, down to the single symbol and the uniform one.
    """
    spark = urls.sparkSession
    counts = urls.select("accepted", F.explode(trigrams(F.col("codes"))).alias("gram")).groupBy("gram").agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
    grid = spark.range(0, SIZE ** 3, 1, 1).withColumnRenamed("id", "gram").join(F.broadcast(counts), "gram", "left")
    grid = grid.fillna(0, ["yes", "no"]).select(
        "gram", "yes", "no", (F.col("gram") % SIZE).alias("c"), F.floor(F.col("gram") / SIZE).alias("ab"),
        (F.floor(F.col("gram") / SIZE) % SIZE).alias("b"))
    sums = {name: grid.groupBy(*keys).agg(F.sum("yes").alias(f"yes_{name}"), F.sum("no").alias(f"no_{name}"))
            for name, keys in {"ab": ["ab"], "bc": ["b", "c"], "b": ["b"], "c": ["c"], "all": []}.items()}
    for name, keys in (("ab", ["ab"]), ("bc", ["b", "c"]), ("b", ["b"]), ("c", ["c"])):
        grid = grid.join(F.broadcast(sums[name]), keys)
    grid = grid.crossJoin(F.broadcast(sums["all"]))

    def log_p(side: str) -> Column:
        one = (F.col(f"{side}_c") + BACKOFF / SIZE) / (F.col(f"{side}_all") + BACKOFF)
        two = (F.col(f"{side}_bc") + BACKOFF * one) / (F.col(f"{side}_b") + BACKOFF)
        return F.log((F.col(side) + BACKOFF * two) / (F.col(f"{side}_ab") + BACKOFF))

    cells = grid.select(F.struct("gram", (log_p("yes") - log_p("no")).alias("ratio")).alias("cell"))
    return cells.agg(F.array_sort(F.collect_list("cell")).alias("cells")).select(F.col("cells.ratio").alias("ratios"))


def ratio_per_character(codes: Column, ratios: Column) -> Column:
    """Length-normalised log-likelihood difference of a URL."""
    total = F.aggregate(trigrams(codes), F.lit(0.0), lambda acc, g: acc + F.get(ratios, g))
    return total / (F.size(codes) - 2)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` to every row.

    The cut between accepted and rejected is calibrated on URLs with a known
    verdict that the models haven't seen: it lies midway between the two
    medians. Without such URLs of both kinds, URLs that no rule fits are allowed. A null
    URL has an empty host and path. Columns of these names are replaced.
    """
    host, path = host_and_path(F.col(url_col))
    judged = pages.withColumn("host", host).withColumn("path", path)
    judged = judged.withColumn("_rule", deciding_rule(F.col("host"), F.col("path"), rules))
    known = judged.where("_rule is not null").select(
        symbols(F.col(url_col)).alias("codes"), (F.col("_rule.verdict") == "allow").alias("accepted"),
        (F.crc32(F.col(url_col).cast("binary")) % 5 == 0).alias("calibrates"))
    ratios = likelihood_ratios(known.where("not calibrates"))
    value = ratio_per_character(F.col("codes"), F.col("ratios"))
    middle = lambda accepted: F.percentile_approx(F.when(F.col("accepted") == accepted, F.col("value")), 0.5, 1000)
    cut = known.where("calibrates").crossJoin(F.broadcast(ratios)).select("accepted", value.alias("value")).agg(
        ((middle(True) + middle(False)) / 2).alias("_cut"))
    model = ratios.crossJoin(F.broadcast(cut)).withColumnRenamed("ratios", "_ratios")
    scored = judged.withColumn("_codes", symbols(F.col(url_col))).crossJoin(F.broadcast(model)).withColumn(
        "score", ratio_per_character(F.col("_codes"), F.col("_ratios")))
    spelt = F.when(F.col("score") < F.col("_cut"), "block").otherwise("allow")
    return scored.withColumn("rule", F.col("_rule.rule")).withColumn(
        "verdict", F.coalesce(F.col("_rule.verdict"), spelt)).drop("_rule", "_codes", "_ratios", "_cut")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_text_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict", "score")
