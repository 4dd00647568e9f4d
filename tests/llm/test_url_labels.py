"""URL verdicts learned from labels that the caller brings."""

import random
import re

from tidemark.llm import jobs, url_filter


def made_up(rng, blocked):
    """A URL made up for the test: blocked hosts are long, with digits and hyphens."""
    word = lambda n: "".join(rng.choice("abcdefghiklmnoprstuvw") for _ in range(n))
    if blocked:
        return f"http://{word(5)}-{word(4)}{rng.randrange(1000, 99999)}-{word(5)}.{rng.choice(['info', 'org'])}/{word(3)}?{word(2)}={rng.randrange(999)}&{word(1)}=1"
    return f"https://{rng.choice(['', 'www.'])}{word(rng.randrange(5, 12))}.{rng.choice(['info', 'org'])}/{word(4)}/{word(7)}"


def test_labelled_urls_decide_on_unknown_hosts(spark, scratch):
    rng = random.Random(12)
    known = [(made_up(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    unknown = [(i, made_up(rng, i % 4 == 0)) for i in range(400)]
    host = lambda url: url.split("/")[2]
    assert not {host(u) for u, _ in known} & {host(u) for _, u in unknown}
    assert not any(re.search(rf"(^|[.-])({url_filter.BLOCKED_WORDS})([.-]|$)", host(u)) for _, u in unknown)
    spark.createDataFrame(unknown, "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    got = jobs.url_verdicts(spark, scratch, spark.createDataFrame(known, "url string, label int")).collect()
    right = sum((r.verdict == "block") == (r.page_id % 4 == 0) for r in got)
    assert len(got) == 400 and right >= 380


def test_no_pages(spark, scratch):
    spark.createDataFrame([], "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    assert jobs.url_verdicts(spark, scratch).count() == 0
