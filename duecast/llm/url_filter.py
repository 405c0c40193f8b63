"""URL filtering: host and path rules first, then a character language-model ratio.

The rules look at host and path, the models at the whole URL with its query. Two variable-order Markov models, of accepted and of rejected URLs, are counted over
all URLs that have a label. The chance of a character after up to ORDER others is
smoothed with the chance after one character fewer, down to a uniform one, so each
place uses as long a context as the counts support. The verdict compares the mean log
ratio per character with a threshold set between the scores of the two classes.

The counts grow with the input, so they stay distributed: every distinct string of
ORDER + 1 characters is scored once and joined to the places where it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.session import materialize

ORDER = 5
#: Weight of the shorter context, in occurrences.
SMOOTHING = 2.0
ALPHABET = 100.0
START, END = "\x02", "\x03"

#: (verdict, host and path): a rule fits the host and its subdomains when the URL's path begins with the rule's.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def host_of(url: Column) -> Column:
    """What stands after the first :// up to a slash, question mark or hash, with A-Z in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct (verdict, rule), or null."""
    chain = F
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        own, slash, rest = rule.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + rest)
        chain = chain.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")))
    return chain if rules else F.lit(None).cast("struct<verdict: string, rule: string>")


def _model(grams: DataFrame) -> DataFrame:
    """The log ratio of each gram's last character, accepted over rejected, from counts (gram, good, bad)."""
    sums = [F.sum(c).alias(c) for c in ("good", "bad")]
    shorter = None
    for k in range(1, ORDER + 2):
        counts = grams.groupBy(F.right("gram", F.lit(k)).alias("gram")).agg(*sums)
        context = counts.groupBy(F.left("gram", F.lit(k - 1)).alias("context")).agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
        joined = counts.withColumn("context", F.left("gram", F.lit(k - 1))).join(context, "context")
        if shorter is None:
            joined = joined.withColumns({"p": F.lit(1 / ALPHABET), "q": F.lit(1 / ALPHABET)})
        else:
            joined = joined.withColumn("less", F.right("gram", F.lit(k - 1))).join(shorter.withColumnRenamed("gram", "less"), "less")
        chance = lambda n, total, before: (F.col(n) + SMOOTHING * F.col(before)) / (F.col(total) + SMOOTHING)
        shorter = materialize(joined.select("gram", chance("good", "all_good", "p").alias("p"), chance("bad", "all_bad", "q").alias("q")), f"url-model-{k}")
    return shorter.select("gram", F.log(F.col("p") / F.col("q")).alias("ratio"))


def url_scores(labelled: DataFrame) -> DataFrame:
    """Mean log ratio per character of every distinct URL (url, verdict: allow, block or null).

    Returns url, score and limit, the score below which the URL looks rejected. The
    limit lies between the mean scores of the two classes, nearer to the tighter one.
    Without examples of both classes, it accepts everything.
    """
    urls = materialize(labelled.groupBy("url").agg(F.first("verdict").alias("verdict")), "urls")
    padded = F.concat(F.lit(START * ORDER), "url", F.lit(END))
    places = urls.select("url", "verdict", padded.alias("text")).select(
        "url", "verdict", F.explode(F.transform(F.sequence(F.lit(1), F.length("text") - ORDER), lambda i: F.substring("text", i, F.lit(ORDER + 1)))).alias("gram")
    )
    grams = materialize(
        places.groupBy("gram").agg(*[F.count(F.when(F.col("verdict") == v, 1)).alias(n) for v, n in (("allow", "good"), ("block", "bad"))]), "url-grams"
    )
    scored = materialize(places.join(materialize(_model(grams), "url-ratios"), "gram").groupBy("url").agg(F.first("verdict").alias("verdict"), F.avg("ratio").alias("score")), "url-scores")
    of = lambda v, f: f(F.when(F.col("verdict") == v, F.col("score")))
    a, b, s, t = scored.agg(of("allow", F.avg), of("block", F.avg), of("allow", F.stddev_pop), of("block", F.stddev_pop)).first()
    limit = float("-inf") if a is None or b is None else (a * (t + 1e-6) + b * (s + 1e-6)) / (s + t + 2e-6)
    return scored.select("url", "score", F.lit(limit).alias("limit"))


def filter_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Add host, path, rule, verdict (allow or block) and url_score to rows with a url.

    URLs that a rule decides are the examples that the two models learn from; the models
    decide the others. A null url, or one without ://, has an empty host and path; the
    models judge what it says, null as an empty URL. All rows and other columns are kept; existing columns of these names
    are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "url_score")
    rows = pages.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    rows = rows.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("_url", F.coalesce("url", F.lit("")))
    scores = url_scores(rows.select(F.col("_url").alias("url"), F.col("_rule.verdict").alias("verdict"))).withColumnRenamed("url", "_url")
    judged = F.when(F.col("score") >= F.col("limit"), "allow").otherwise("block")
    return rows.join(scores, "_url").select(
        *pages.columns, "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", judged).alias("verdict"), F.col("score").alias("url_score")
    )
