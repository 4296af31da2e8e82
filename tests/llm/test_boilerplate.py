"""Tests for suffix arrays, HTML parsing and main text extraction on synthetic sites."""

from __future__ import annotations

import random

import numpy as np
import pytest

from chronomart.llm.boilerplate import ExtractionConfig, extract_main_text
from chronomart.llm.markup import parse_blocks
from chronomart.llm.packing import pack, unpack
from chronomart.llm.suffixes import (
    max_over_covering_substrings,
    count_substring_streams,
    build_suffix_array,
)
from tests.llm.support import prose, table, add_conflicting_columns
from tests.support import to_multiset, get_physical_plan, collect_task_metrics

COOKIE_NOTICE = "We store small files on your device to improve this site"
PUBLISHER_NOTICE = f"Published by an invented company {prose(99, 150)}"
MENU = "".join(
    f"<li><a href='/{name}'>{name}</a>" for name in ("Home", "News", "Sport", "About")
)

# Page templates with placeholders for the title, the paragraphs, and page-specific text outside the article.
LAYOUTS = {
    "semantic": f"""<header><h1>The site</h1><nav><ul>{MENU}</ul></nav></header><main><article><header><h1>{{title}}
        </h1></header>{{paragraphs}}<aside>{{other}}</aside></article><section id="comments"><article><p>{{other}}
        </article></section></main><form><label>Search</label><button>Go</button></form><footer>{PUBLISHER_NOTICE}""",
    "classes": f"""<div class="cookieNotice">{COOKIE_NOTICE}</div><form><div class="page has-sidebar"><h1>{{title}}</h1>
        <div class="story">{{paragraphs}}<div class="ad-slot">{{other}}</div></div>
        <div class=sidebar>{{other}}</div></div></form><div id="footer">{PUBLISHER_NOTICE}</div>""",
    "nameless": f"""<div><ul>{MENU}</ul></div><div>{COOKIE_NOTICE}</div><div><h1>{{title}}</h1>{{paragraphs}}
        <p>Tell all your friends about this story</p></div><div><h3>What our readers think of it</h3>
        <div><p>{{other}}</p></div></div><div><p>{PUBLISHER_NOTICE}</p><p>{COOKIE_NOTICE}</p></div>""",
    "blog": f"""<div class="post-header"><h1>{{title}}</h1></div><div class="text with-ads">{{paragraphs}}</div>
        <div class="widget">{{other}}</div><div>{PUBLISHER_NOTICE}</div>""",
    "neighbours": """<div>{other}</div><div><h1>{title}</h1>{paragraphs}</div><div><p>{other}</p></div>""",
    "table": f"""<table><tr><td>{COOKIE_NOTICE}<td><h2>{{title}}</h2>{{paragraphs}}<td>{PUBLISHER_NOTICE}<br>{COOKIE_NOTICE}</table>""",
}


def make_site_pages(layout: str, seeds, first_id: int = 0) -> list[tuple]:
    """Return one (page ID, URL, HTML, expected text) row per seed."""
    pages = []
    for page_id, seed in enumerate(seeds, first_id):
        title, *texts = (
            prose(10 * seed + part, length)
            for part, length in enumerate((5, 40, 1, 25))
        )
        paragraphs = "".join(f"<p>{text}</p>" for text in texts)
        html = LAYOUTS[layout].format(
            title=title, paragraphs=paragraphs, other=prose(5000 + page_id, 20)
        )
        pages.append(
            (
                page_id,
                f"https://{layout}.example.org/{page_id}",
                html,
                "\n".join([title, *texts]),
            )
        )
    return pages


def assert_extracted(spark, pages, config=ExtractionConfig()):
    pages_df = add_conflicting_columns(
        table(spark, (page[:3] for page in pages), "pages"),
        "host",
        "shard",
        "text",
        "page",
    )
    extracted_df = extract_main_text(pages_df, config).select("page_id", "url", "text")
    assert to_multiset(extracted_df) == to_multiset(
        (page_id, url, text) for page_id, url, _, text in pages
    )


@pytest.mark.parametrize("depth", [1, 2, 3, 6, 400])
def test_suffix_array_is_sorted_up_to_depth(depth):
    tokens = random.Random(depth).choices(range(3), k=300)
    suffix_array, matches_previous = build_suffix_array(np.array(tokens), depth)
    prefixes = [tokens[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(300)) and prefixes == sorted(prefixes)
    assert matches_previous.tolist() == [
        False,
        *(a == b for a, b in zip(prefixes, prefixes[1:])),
    ]


def test_stream_counts_match_brute_force_substring_search():
    rng = random.Random(1)
    streams = ["".join(rng.choices("012", k=rng.randrange(30))) for _ in range(20)] + [
        "",
        "777777777777",
    ]
    expected = [
        max(
            [
                1,
                *(
                    sum(stream[a:b] in other for other in streams)
                    for a in range(pos + 1)
                    for b in ends(a, pos, stream)
                ),
            ]
        )
        for stream in streams
        for pos in range(len(stream))
    ]
    tokens = np.array([int(token) for token in "".join(streams)])
    counts = count_substring_streams(
        tokens, np.array([len(stream) for stream in streams]), 4
    )
    assert max_over_covering_substrings(counts, 4).tolist() == expected


def ends(start: int, covered_pos: int, stream: str) -> range:
    return range(max(start + 4, covered_pos + 1), len(stream) + 1)


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<P>a <b>b</B>c\n &amp;&nbsp;&#233; &lt;i&gt;<p>d<br>e",
            ["a bc & é <i>", "d", "e"],
        ),
        (
            '<title>t</title><script>"</p>x"</script><style>p{}</style>a<!-- <p>c -->b',
            ["ab"],
        ),
        ("<div title=\"a>b\" x='<'>1 < 2</span></div></div>3", ["1 < 2", "3"]),
        (
            "<p>a<span hidden>b</span><button>c</button><svg/>d<script>never closed",
            ["ad"],
        ),
        ("a&#" + "9" * 5000 + ";<p class=", ["a\ufffd"]),
        ("<div>" * 50_000 + "deep" + "</i>" * 50_000, ["deep"]),
    ],
    ids=["inline", "unseen", "brackets", "hidden", "broken", "deep"],
)
def test_parses_blocks_from_malformed_html(html, texts):
    assert [block.text for block in parse_blocks(html)[1]] == texts


def test_extracts_only_article_text_from_each_layout(spark):
    assert_extracted(
        spark,
        [
            page
            for n, layout in enumerate(LAYOUTS)
            for page in make_site_pages(layout, range(8), 100 * n)
        ],
    )


def test_unlabelled_boilerplate_is_detected_only_when_repeated(spark):
    single_page, *_ = make_site_pages("nameless", [1])
    assert (
        PUBLISHER_NOTICE
        in extract_main_text(table(spark, [single_page[:3]], "pages")).first().text
    )
    assert_extracted(
        spark,
        [
            *make_site_pages("table", [1, 2]),
            *make_site_pages("semantic", [1], 5),
            *make_site_pages("classes", [1], 6),
        ],
    )


def test_detects_boilerplate_in_every_shard_of_large_host(spark):
    assert_extracted(
        spark, make_site_pages("nameless", range(200)), ExtractionConfig(shard_pages=25)
    )


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    assert_extracted(
        spark,
        [
            *make_site_pages("nameless", [1, 1, 1, 1, *range(2, 9)]),
            *make_site_pages("semantic", [1] * 9, 100),
        ],
    )


def test_keeps_shared_line_next_to_long_list_or_paragraph_with_line_break(spark):
    templates = [
        "<div><p>{}</p><ul><li>{}<li>{}</ul><p>{}</p></div>",
        "<div><p>{}</p><p>{}<br>{}</p><p>{}</p></div>",
    ]
    pages = []
    for page_id in range(4):
        texts = [
            COOKIE_NOTICE,
            prose(page_id, 60),
            prose(10 + page_id, 60),
            prose(20 + page_id, 5),
        ]
        pages.append(
            (
                page_id,
                f"https://example.org/{page_id}",
                templates[page_id % 2].format(*texts),
                "\n".join(texts),
            )
        )
    assert_extracted(spark, pages)


def test_removes_unlabelled_rotating_ads_inside_article(spark):
    pages = []
    for page_id in range(9):
        before = prose(page_id, 30)
        ad_text = prose(100 + page_id % 3, 12)
        after = prose(50 + page_id, 30)
        html = f"<article><p>{before}</p><div>{ad_text}</div><p>{after}</p></article>"
        pages.append(
            (page_id, f"https://example.org/{page_id}", html, f"{before}\n{after}")
        )
    assert_extracted(spark, pages)


def make_page_with_box(
    page_id: int,
    article_seed: int,
    box_text: str,
    is_kept: bool,
    host: str = "example.org",
) -> tuple:
    before = prose(article_seed, 30)
    after = prose(500 + article_seed, 30)
    html = f"<article><p>{before}</p><div>{box_text}</div><p>{after}</p></article>"
    return (
        page_id,
        f"https://{host}/{page_id}",
        html,
        "\n".join([before, *[box_text] * is_kept, after]),
    )


@pytest.mark.parametrize("shard_pages", [1000, 8, 1])
def test_removes_infrequent_ads_regardless_of_shard_size(spark, shard_pages):
    ad_on_two_pages = [
        make_page_with_box(n, n, prose(1000 + n // 2, 12), False) for n in range(20)
    ]
    ad_on_five_pages = [
        make_page_with_box(n, n, prose(2000 + n // 5, 12), False) for n in range(20, 40)
    ]
    unique_box_pages = [
        make_page_with_box(n, n, prose(3000 + n, 12), True) for n in range(40, 45)
    ]
    duplicate_pages = [
        make_page_with_box(n, 45, prose(4000, 12), True) for n in range(45, 55)
    ]
    other_host_pages = [
        make_page_with_box(n, n, prose(2980 + n, 12), True, "example.com")
        for n in range(60, 70)
    ]
    empty_pages = [
        (70, "https://example.org/70", None, ""),
        (71, "https://example.org/71", "<nav>menu</nav>", ""),
    ]
    pages = [
        *ad_on_two_pages,
        *ad_on_five_pages,
        *unique_box_pages,
        *duplicate_pages,
        *other_host_pages,
        *empty_pages,
    ]
    assert_extracted(spark, pages, ExtractionConfig(shard_pages=shard_pages))


def make_page_with_notice(
    page_id: int, has_notice: bool, is_kept: bool, host: str = "example.org"
) -> tuple:
    article_text = prose(page_id, 60)
    html = f"<article><p>{article_text}</p>{f'<p>{COOKIE_NOTICE}</p>' * has_notice}</article>"
    return (
        page_id,
        f"https://{host}/{page_id}",
        html,
        "\n".join([article_text, *[COOKIE_NOTICE] * (has_notice and is_kept)]),
    )


def test_thousands_of_duplicate_pages_do_not_affect_extraction(spark):
    pages = [
        make_page_with_notice(page_id, page_id > 0, False) for page_id in range(40)
    ]
    _, url, html, text = pages[0]
    # Half of the duplicates differ only in a script element, which produces no text.
    duplicate_pages = [
        (n, f"{url}?{n}", f"{html}<script>{n * (n % 2)}</script>", text)
        for n in range(100, 4100)
    ]
    assert_extracted(spark, [*pages, *duplicate_pages])


@pytest.mark.parametrize("shard_pages", [1000, 8, 1])
def test_repeated_prose_is_classified_by_host_wide_frequency(spark, shard_pages):
    above_threshold = [make_page_with_notice(n, n < 41, False) for n in range(50)]
    below_threshold = [
        make_page_with_notice(n, n < 139, True, "example.com") for n in range(100, 150)
    ]
    texts = [
        [prose(7, 200), prose(n, 5)] if n < 218 else [prose(n, 300)]
        for n in range(200, 220)
    ]
    near_duplicates = [
        (n, f"https://example.net/{n}", "<p>".join(text), "\n".join(text))
        for n, text in enumerate(texts, 200)
    ]
    assert_extracted(
        spark,
        [*above_threshold, *below_threshold, *near_duplicates],
        ExtractionConfig(shard_pages=shard_pages),
    )


def test_sharding_does_not_affect_quoted_prose_or_block_counts(spark):
    quoting_pages = [
        make_page_with_box(n, n, prose(n + 1, 12), False) for n in range(100, 112)
    ]
    aside_pages = [
        (n, f"https://example.com/{n}", f"<p>{prose(n, 30)}<aside>{prose(n // 2, 9)}")
        for n in range(200, 212)
    ]
    pages_df = table(
        spark,
        (
            page[:3]
            for page in [
                *make_site_pages("nameless", range(12)),
                *quoting_pages,
                *aside_pages,
            ]
        ),
        "pages",
    )
    assert to_multiset(
        extract_main_text(pages_df, ExtractionConfig(shard_pages=2))
    ) == to_multiset(extract_main_text(pages_df))


def test_pages_are_parsed_and_shuffled_once(spark, tmp_path):
    table(
        spark, (page[:3] for page in make_site_pages("nameless", range(20))), "pages"
    ).write.parquet(f"{tmp_path}/pages")
    extracted_df = extract_main_text(
        spark.read.parquet(f"{tmp_path}/pages"), ExtractionConfig(shard_pages=5)
    )
    assert len(extracted_df.collect()) == 20
    assert (
        get_physical_plan(extracted_df).partition("Initial Plan")[0].count("MapInArrow")
        == 1
    )


def test_host_aggregation_shuffles_far_less_than_one_hash_per_substring(spark):
    n_pages, n_words = 64, 2000
    pages_df = table(
        spark,
        ((n, f"https://example.org/{n}", prose(n, n_words)) for n in range(n_pages)),
        "pages",
    )

    def measure_shuffle_bytes(shard_pages: int) -> int:
        task_metrics = collect_task_metrics(
            spark,
            extract_main_text(
                pages_df, ExtractionConfig(shard_pages=shard_pages)
            ).collect,
        )
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for metrics in task_metrics
        )

    assert (
        measure_shuffle_bytes(8) - measure_shuffle_bytes(n_pages)
        < 3 * n_pages * n_words
    )


def test_hash_prefix_collisions_are_not_treated_as_repeats(spark):
    # A single false positive among the substrings covering a one-word box would remove that box.
    unique_box_pages = [
        make_page_with_box(n, n, f"the-same-long-beginning-{n}", True)
        for n in range(300)
    ]
    ad_on_two_pages = [
        make_page_with_box(n, n, prose(1000 + n // 2, 12), False)
        for n in range(300, 340)
    ]
    assert_extracted(
        spark,
        [*unique_box_pages, *ad_on_two_pages],
        ExtractionConfig(shard_bytes=2**13),
    )


@pytest.mark.parametrize(
    "numbers",
    [[], [0], [255, 256, 1], [2**64 - 1, 0, 2**63], [*range(200_000)]],
    ids=len,
)
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.uint64))).tolist() == numbers


def test_handles_edge_case_rows_and_very_long_page(spark):
    long_page_paragraphs = [prose(seed, 30) for seed in range(10_000)]
    duplicate_page = (3, "https://example.org/3", f"<p>{COOKIE_NOTICE}", COOKIE_NOTICE)
    pages = [
        (1, "https://example.org/1", None, ""),
        (2, "https://empty.example.org", "", ""),
        duplicate_page,
        duplicate_page,
        (None, None, "no markup", "no markup"),
        (4, "not an address", "<nav>furniture alone</nav>", ""),
        (
            5,
            "HTTP://WWW.example.org:80",
            "<p>".join(long_page_paragraphs),
            "\n".join(long_page_paragraphs),
        ),
    ]
    assert_extracted(spark, pages)


def test_handles_empty_input(spark):
    assert_extracted(spark, [])
