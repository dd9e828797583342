from __future__ import annotations

import html
import re
from html.parser import HTMLParser
from random import Random

import numpy as np
import pytest

from kerbline.llm.arrays import stable_argsort
from kerbline.llm.html_blocks import parse_page
from kerbline.llm.main_text import extract_main_text
from kerbline.llm.outlines import PACKED_OUTLINES_SCHEMA, Outlines, compressed
from kerbline.llm.queries import page_main_texts
from kerbline.llm.tables import PAGES
from kerbline.llm.tasks import SHARD_BYTES
from tests.llm.corpus import (
    LARGE_SCALE_CONF,
    create_df,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    get_sample_tables_dir,
    settings,
)


def extract_text_rows(spark, rows: list[tuple]) -> list[tuple]:
    return collect_sorted_rows(
        extract_main_text(create_df(spark, rows, PAGES.schema)).select(
            "page_id", "text"
        )
    )


def get_marked_article_text(page: str) -> str:
    article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
        for part in re.split("</?(?:p|h1)>", article_html)
    )
    return "\n\n".join(filter(None, blocks))


def generate_unmarked_pages(rng: Random, articles: list[list[str]]) -> list[str]:
    """Generate pages whose menu, ads, synthetic reader comment and footer have no semantic markup."""
    menu, legal_notice, call_to_action = (
        generate_text(rng, num_words) for num_words in (6, 14, 9)
    )
    ads = [generate_text(rng, 10) for _ in range(3)]
    return [
        f'<div class="k1">{menu}</div><div class="m7">{rng.choice(ads)}</div><div class="q2">'
        f'<h2>{title}</h2><p>{first}</p><div class="z9">Anzeige</div>'
        f'{"".join(f"<p>{paragraph}</p>" for paragraph in rest)}<p>{call_to_action}</p></div>'
        f'<div class="v5"><p>{generate_text(rng, 20)}</p></div><div class="x4">{legal_notice} page {page_number}</div>'
        for page_number, (title, first, *rest) in enumerate(articles)
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d<br>e<p>&lt;p&gt; &amp;amp; &#233;&copy;",
            ["a bc d e", "<p> &amp; é©"],
        ),
        (
            "<title>t</title><style>p{}</style><script>x='</p>y'</script>a<!-- <p>b -->c",
            ["ac"],
        ),
        ("<ul><li>a<li>b</ul>c<hr>d</p>e</div>", ["a", "b", "c", "d", "e"]),
        (
            "<div hidden><p>a</div><p style='display: none'>b</p><p>c<button>d</button>e",
            ["ce"],
        ),
        (
            "<p title='a > b'>c</p><![odd[ d ]]><table><tr><td>e<td>f<tr><td>g</table>",
            ["c", "e", "f", "g"],
        ),
    ],
)
def test_parse_page_extracts_visible_text_blocks(page, blocks):
    assert [block.text for block in parse_page(page).blocks] == blocks


def test_only_irregular_markup_uses_fallback_parser(monkeypatch):
    feed_calls, original_feed = [], HTMLParser.feed
    monkeypatch.setattr(
        HTMLParser,
        "feed",
        lambda parser, data: feed_calls.append(data) or original_feed(parser, data),
    )
    regular = """<!DOCTYPE html><script async src=a.js>if (a<b) x='</p>'</script><!-- <p>no -->
        <DIV data-x='1>2' class="k">a &amp; <a href=/b/>b</a><br/>c</DIV>d"""
    assert [block.text for block in parse_page(regular).blocks] == ["a & b c", "d"]
    assert feed_calls == []
    irregular = "< e<p>f"
    assert [block.text for block in parse_page(regular + irregular).blocks] == [
        "a & b c",
        "d< e",
        "f",
    ]
    assert feed_calls == [irregular]


def test_fallback_parser_matches_fast_path():
    def parse_outline(markup: str) -> tuple[list, list]:
        page = parse_page(markup)
        blocks = [
            (block.text, block.element.slot, block.is_link, block.is_furniture)
            for block in page.blocks
        ]
        return blocks, [
            (landmark.first, landmark.stop, landmark.slot)
            for landmark in page.landmarks
        ]

    # Synthetic markup, including deliberately malformed fragments.
    fragments = """<p>|</p>|<P CLASS=Ad>|<div id='a>b' class="x&#45;nav">|</div>|<div/>|<div hidden>|<li id=a/>
        |<p style="display:none">|<div role=main>|<article>|</article>|<header>|<h1>|<a href=x>|</a>|<hr />
        |<script>|</SCRIPT >|<style a="b">|</style>|<script/>|<!--|-->|<!x>|<?x>|<p a = b>|<p a="|<|>
        |&am|p;|&#233|one| two """.split(
        "|"
    )
    rng = Random(6)
    for _ in range(2000):
        markup = "".join(rng.choices(fragments, k=12))
        assert parse_outline(markup) == parse_outline(f"</b >{markup}"), markup


@pytest.mark.parametrize("dtype", [np.uint8, np.int32, np.int64, np.uint64])
def test_stable_argsort_preserves_tie_order_and_distinguishes_adjacent_keys(dtype):
    min_value = np.iinfo(dtype).min
    max_value = np.iinfo(dtype).max
    values = np.array(
        [min_value, min_value + 1, 0, 1, 2, max_value - 1, max_value], dtype
    )
    for count in (0, 1, 2, 1024, 3000):
        keys = np.random.default_rng(count).choice(values, count)
        assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()


def test_packed_outlines_are_compact_and_lossless():
    text = generate_text(Random(7), 30_000)
    outlines = Outlines.parse(np.zeros(2, np.int64), [text.encode(), None])
    packed = dict(zip(PACKED_OUTLINES_SCHEMA.split()[::2], outlines.pack()))
    baseline_vocabulary = compressed(" ".join(outlines.vocabulary.to_pylist()).encode())
    assert len(packed["vocabulary"]) < 0.9 * len(baseline_vocabulary)
    assert Outlines.unpack(packed).texts(np.ones(1, bool)).to_pylist() == [text, ""]


@pytest.mark.parametrize("conf", [{}, {**LARGE_SCALE_CONF, SHARD_BYTES.key: 60_000}])
def test_detects_host_template_from_repetition_alone(spark, conf):
    rng = Random(1)
    shared_quote = generate_text(rng, 60)
    rows = []
    expected = []
    for host, num_articles in (("large.example", 200), ("small.example", 24)):
        articles = [
            [generate_text(rng, num_words) for num_words in (5, 40, 50, 30)]
            for _ in range(num_articles)
        ]
        articles[1][3] = articles[2][3] = shared_quote
        articles += [
            articles[0],
            articles[0],
            [*articles[0][:3], generate_text(rng, 8)],
        ]
        for page, article in zip(generate_unmarked_pages(rng, articles), articles):
            rows.append((len(rows), f"https://{host}/{len(rows)}", page))
            expected.append((len(expected), "\n\n".join(article)))
    with settings(spark, conf):
        assert extract_text_rows(spark, rows) == expected


def test_sharded_host_template_is_detected_across_all_pages(spark):
    # Synthetic pages, padded with a script so that each shard holds only one or two of them.
    rng = Random(3)
    notice = generate_text(rng, 12)
    call_to_action = generate_text(rng, 9)
    script = f"<script>{'x' * 4000}</script>"
    articles = [
        [generate_text(rng, num_words) for num_words in (5, 40, 50)] for _ in range(24)
    ]
    articles.append(articles[5])
    rows = [(-1, "http://a.example/empty", None)]
    for page_id, (title, first, second) in enumerate(articles):
        section_notice = f"<div class=k>{notice}</div>" if page_id < 3 else ""
        page = f"{script}<article><h1>{title}</h1><p>{first}</p>{section_notice}<p>{second}<p>{call_to_action}</article>"
        rows.append((page_id, f"http://a.example/{page_id}", page))
    pages = create_df(spark, rows, PAGES.schema)
    with settings(spark, {SHARD_BYTES.key: 6000}):
        sharded_rows = collect_sorted_rows(extract_main_text(pages))
    assert [row[2] for row in sharded_rows] == ["", *map("\n\n".join, articles)]
    assert sharded_rows == collect_sorted_rows(extract_main_text(pages))


def test_handles_sharded_hosts_with_no_words_or_only_cross_host_repeats(spark):
    rng = Random(4)
    lead = generate_text(rng, 12)
    bodies = [generate_text(rng, 40) for _ in range(4)]
    pages = [
        *(f"<div class=a>{lead}</div><p>{body}</p>" for body in bodies),
        "<br>" * 90,
        "x" + " " * 300,
    ]
    with settings(spark, {SHARD_BYTES.key: 200}):
        actual = extract_text_rows(
            spark, [(n, f"http://{n}.example/", page) for n, page in enumerate(pages)]
        )
    assert actual == list(
        enumerate([*(f"{lead}\n\n{body}" for body in bodies), "", "x"])
    )


def test_template_detection_ignores_cross_host_repeats(spark):
    rng = Random(2)
    lead = generate_text(rng, 12)
    bodies = [generate_text(rng, 40) for _ in range(12)]
    pages = [
        f"<div class=a>{lead}</div><div class=b><p>{body}</p><p>{n}</p></div>"
        for n, body in enumerate(bodies)
    ]
    multi_host_rows = extract_text_rows(
        spark, [(n, f"http://{n}.example/", page) for n, page in enumerate(pages)]
    )
    single_host_rows = extract_text_rows(
        spark, [(n, f"http://one.example/{n}", page) for n, page in enumerate(pages)]
    )
    assert multi_host_rows == [
        (n, f"{lead}\n\n{body}\n\n{n}") for n, body in enumerate(bodies)
    ]
    assert single_host_rows == [(n, f"{body}\n\n{n}") for n, body in enumerate(bodies)]


def test_markup_rules_remove_non_repeating_boilerplate(spark):
    # The page and its reader comment are synthetic test data.
    page = """<body class="with-sidebar"><header><h1>Site</h1></header><div id="cookieNotice">Accept?</div>
        <form><div class="layout has-sidebar"><main><nav>Home</nav>
        <article><header><h1>Title</h1></header><p>See <a href=x>this long link</a>.
        <div class="ad-slot">Buy</div>
        <form><label>Mail</label></form><p>End.</p><footer>Tags</footer></article>
        <section id="comments"><article>A reader writes a lot more than there is above.</article></section>
        </main><aside>More</aside></div></form><footer>Legal</footer>"""
    plain_page = "<div><a href=1>One</a></div><div><h1>Title</h1><p>The body.<p class=comment>No.</div>"
    assert extract_text_rows(
        spark, [(1, "http://a.example/", page), (2, "http://b.example/", plain_page)]
    ) == [
        (1, "Title\n\nSee this long link.\n\nEnd."),
        (2, "Title\n\nThe body."),
    ]


@pytest.mark.parametrize(
    "entry", ["<article>{}</article>", "<div><article>{}</article></div>"]
)
def test_preserves_content_split_across_sibling_articles(spark, entry):
    # The pages and their reader comments are synthetic test data.
    rng = Random(5)
    teaser = generate_text(rng, 15)
    stories = [
        [generate_text(rng, num_words) for num_words in (20, 50, 30)] for _ in range(6)
    ]
    stories.append(stories[5])
    rows = []
    for page_id, story in enumerate(stories):
        entries = "".join(map(entry.format, [*story, teaser] if page_id < 3 else story))
        comment = f"<article class=comment>{generate_text(rng, 25)}</article>"
        unrelated_article = (
            f"<section><article>{generate_text(rng, 25)}</article></section>"
        )
        rows.append(
            (
                page_id,
                f"http://a.example/{page_id}",
                entries + comment + unrelated_article,
            )
        )
    expected = list(enumerate(map("\n\n".join, stories)))
    assert extract_text_rows(spark, rows) == expected
    with settings(spark, {SHARD_BYTES.key: 2000}):
        assert extract_text_rows(spark, rows) == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = " ".join(map(str, range(400_000)))
    multi_article_page = "<article>one two</article><article>three four</article>"
    cases = [
        (1, None, None, ""),
        (2, "", "", ""),
        (3, "no host", "plain text", "plain text"),
        (4, "http://a.example/", "<nav>Menu</nav><article></article>", ""),
        (5, "http://a.example/", "<div>" * 5000 + long_text, long_text),
        (6, "http://b.example/", multi_article_page, "one two\n\nthree four"),
        *[
            (
                None,
                "http://c.example/",
                "<h2>The same</h2><p>page again</p>",
                "The same\n\npage again",
            )
        ]
        * 9,
    ]
    pages = add_conflicting_columns(
        create_df(spark, [case[:3] for case in cases], PAGES.schema)
    )
    assert_rows_equal(
        extract_main_text(pages).drop("n_template_blocks"),
        [(*case[:2], case[3]) for case in cases],
    )
    assert extract_text_rows(spark, [cases[0][:3]]) == [(1, "")]
    assert extract_text_rows(spark, []) == []


def test_extracts_sample_articles_without_semantic_tags(spark):
    pages = read_sample_rows("pages", "page_id", "url", "html", scale="sf0.1")
    replacements = {
        "nav": "center",
        "article": "section",
        "footer": "address",
        'class="ad"': 'class="x"',
    }
    tag_pattern = re.compile('(?<=[</])(?:nav|article|footer)(?=>)|class="ad"')
    actual = extract_text_rows(
        spark,
        [
            (*row[:2], tag_pattern.sub(lambda tag: replacements[tag[0]], row[2]))
            for row in pages
        ],
    )
    exact_matches = set(actual) & {
        (page_id, get_marked_article_text(page)) for page_id, _, page in pages
    }
    assert len(exact_matches) > 0.98 * len(pages)


def test_query_extracts_sample_articles(spark):
    pages = read_sample_rows("pages", "page_id", "url", "html", scale="sf0.01")
    expected = [
        (
            page_id,
            url,
            get_marked_article_text(page),
            len(get_marked_article_text(page)),
        )
        for page_id, url, page in pages
    ]
    assert_rows_equal(
        page_main_texts(spark, get_sample_tables_dir("sf0.01")).drop(
            "n_template_blocks"
        ),
        expected,
    )
