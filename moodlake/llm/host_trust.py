"""URL filter: block and allow rules, and for all other hosts trust that spreads over the link graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.common import save
from moodlake.sources.tables import read_table

#: (host, start of the path, verdict); a rule also holds for the host's subdomains, and the longest that fits wins.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
DAMPING = 0.85
ROUNDS = 12
#: A host is blocked if its distrust is over this share of its trust and distrust together.
MAX_DISTRUST = 0.5
#: Hosts named so are other doors to the site of their parent. Other subdomains may belong to someone else.
SAME_SITE = r"^(?:www[0-9]*|m)\.([^.]+\..+)$"
#: Endings under which countries register names, such as co.uk: no site of their own.
REGISTRY = r"^(?:ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2}$"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))]
    return F.coalesce(*fits)


def host_links(pages: DataFrame) -> DataFrame:
    """Links between hosts, ``a`` to ``b`` with the number of pages ``n``.

    Taken from the links in the html that name a host, with or without a scheme.
    The www and m hosts of a site also link to it and back, so that they share
    their standing; other subdomains do not, since unrelated sites can have the
    same provider or registry above them.
    """
    links = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(r"(?i)\b(?:href|src)\s*=\s*[\"']?(?:https?:)?(//[^\"'\s>]+)"), F.lit(1))
    hosts = pages.select(host_of(F.col("url")).alias("a"), links.alias("links"))
    outward = hosts.select("a", F.explode(F.array_distinct(F.transform("links", lambda link: host_of(F.concat(F.lit("http:"), link))))).alias("b"))
    site = F.regexp_extract("host", SAME_SITE, 1)
    own = (outward.select(F.col("a").alias("host")).union(outward.select("b")).union(hosts.select("a")).distinct()
           .select(F.col("host").alias("a"), site.alias("b")).where((F.col("b") != "") & ~F.col("b").rlike(REGISTRY)))
    links = outward.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    sites = own.unionByName(own.select(F.col("b").alias("a"), F.col("a").alias("b"))).withColumn("n", F.lit(1).cast("long"))
    return (links.unionByName(sites).where("a <> b and a <> '' and b <> ''").groupBy("a", "b").agg(F.sum("n").alias("n")))


def spread(links: DataFrame, seeds: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """``host``, ``trust`` and ``distrust``: two personalised PageRanks over ``links``.

    ``seeds`` has ``host``, ``trust`` and ``distrust``, each column adding up to 1
    (or all 0). Trust follows links from trusted hosts; distrust goes against
    them, to hosts that link to blocked ones. Both move in one pass a round.
    """
    links = save(links, "host-links")
    # Summed first and joined back, so that the links of one hub host can be split over many tasks.
    leaving, arriving = (links.groupBy(end).agg(F.sum("n").alias("total")) for end in ("a", "b"))
    part = F.col("n") / F.col("total")
    ahead = links.join(leaving, "a").select("a", "b", part.alias("share"), F.lit(0.0).alias("back"))
    back = links.join(arriving, "b").select(
        F.col("b").alias("a"), F.col("a").alias("b"), F.lit(0.0).alias("share"), part.alias("back"))
    moves = save(ahead.unionByName(back).groupBy("a", "b").agg(F.sum("share").alias("share"), F.sum("back").alias("back")), "host-moves")
    ranks = seeds
    for i in range(rounds):
        moved = moves.join(ranks, moves.a == ranks.host).select(
            F.col("b").alias("host"), (damping * F.col("share") * F.col("trust")).alias("trust"),
            (damping * F.col("back") * F.col("distrust")).alias("distrust"))
        start = seeds.select("host", ((1 - damping) * F.col("trust")).alias("trust"), ((1 - damping) * F.col("distrust")).alias("distrust"))
        ranks = moved.unionByName(start).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        if i % 3 == 2 or i == rounds - 1:
            ranks = save(ranks, "host-ranks")
    return ranks


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` of every row of ``pages``.

    A rule that fits decides. Other pages are blocked if more distrust than
    trust reaches their host; seeds are the hosts of pages that a rule allows or
    blocks, by their number. Hosts that neither reaches are allowed, as are urls
    that are null or have no host. Repeated rows are judged alike.
    """
    rules = RULES if rules is None else rules
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    found = parts.withColumn("match", _rule_for(F.col("host"), F.col("path"), rules))
    known = found.where("match is not null").groupBy("host").agg(
        F.count_if(F.col("match.verdict") == "allow").alias("allowed"), F.count_if(F.col("match.verdict") == "block").alias("blocked"))
    known = save(known, "host-seeds")
    total = known.agg(F.sum("allowed"), F.sum("blocked")).first()
    seeds = known.select("host", (F.col("allowed") / F.lit(float(total[0] or 1))).alias("trust"),
                         (F.col("blocked") / F.lit(float(total[1] or 1))).alias("distrust"))
    ranks = spread(host_links(pages), seeds)
    bad = F.col("distrust") > MAX_DISTRUST * (F.col("trust") + F.col("distrust"))
    return found.join(ranks, "host", "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.when(bad, "block"), F.lit("allow")).alias("verdict"), "trust", "distrust")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block verdict for the url of every page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
