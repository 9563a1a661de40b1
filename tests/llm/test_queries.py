"""Check queries against reference SQL or source data on sample, edge-case and empty tables."""

import html
import re

import pytest

from tableferry.llm import queries
from tests.support import assert_matches_sql, assert_same_rows

QUERIES_WITH_SQL = [
    queries.near_duplicate_groups,
    queries.repeated_passage_removal,
    queries.nearest_neighbours,
    queries.benchmark_overlap,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    assert_matches_sql(
        query(spark, corpus_dir), corpus_dir, queries.result_sql(query.__name__)
    )


def test_main_texts_extracts_article_content(spark, corpus_dir):
    def extract_article(page):
        body = "".join(re.findall("(?s)<article>(.*)</article>", page or ""))
        blocks = (
            re.sub("<b>|<br>", " ", block) for block in re.split("</?(?:p|h1)>", body)
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = queries.read_table(spark, corpus_dir, "pages").collect()
    expected = [
        (row.page_id, row.url, text := extract_article(row.html), len(text))
        for row in pages
    ]
    assert_same_rows(queries.main_texts(spark, corpus_dir), expected)
