"""Tests for main-text extraction on synthetic sites."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from gaugeworks.llm.site_templates import TemplateThresholds, extract_main_text
from tests.llm.support import CONFLICTING_COLUMNS, generate_prose
from tests.support.frames import make_dataframe, tuples


def extract_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    rows = [(id, *page) for id, page in enumerate(pages)]
    pages_df = make_dataframe(spark, "page_id long, url string, html string", rows)
    pages_df = pages_df.withColumns(
        dict.fromkeys(["text", "lines", "template", *CONFLICTING_COLUMNS], F.lit(0))
    )
    return [text for _, text in tuples(extract_main_text(pages_df), "page_id", "text")]


def make_unmarked_page(body: str, page_index: int = 0) -> str:
    """Build a page whose template is detectable only by repetition across pages, not by markup."""
    return (
        f"<div class=c{page_index}><div>Gazette</div><div>Since 1901</div></div>"
        f"<div><p>{body}<p>Thanks for reading</div><div>Teaser {page_index % 3}</div>"
    )


def test_repeated_subtrees_are_removed_per_host(spark):
    articles = [generate_prose(seed, 20) for seed in range(12)]
    urls = ["https://a.example/x", "HTTP://user@A.example:80?y"] * 6
    pages = [(urls[i], make_unmarked_page(text, i)) for i, text in enumerate(articles)]
    pages += [
        (url, make_unmarked_page("Own"))
        for url in ("https://b.example/", None, "no host")
    ]
    full_text = "Gazette\nSince 1901\nOwn\nThanks for reading\nTeaser 0"
    assert extract_texts(spark, pages) == [*articles, full_text, full_text, full_text]


def test_duplicate_pages_and_shared_paragraphs_are_not_treated_as_template(spark):
    articles = ["Copied\nA quote"] * 40 + [
        f"{generate_prose(i, 9)}\nA quote" for i in range(4)
    ]
    articles += [generate_prose(i, 9) for i in range(4, 8)]
    pages = [
        ("//a.example", make_unmarked_page(text.replace("\n", "<p>")))
        for text in articles
    ]
    assert extract_texts(spark, pages) == articles


def test_single_page_hosts_use_markup_heuristics(spark):
    long_text = generate_prose(1, 100_000)
    cases = {
        None: "",
        "": "",
        "<nav>Menu</nav><script>if (a < b) write('</p>x')</script><style>p{}</style>": "",
        "plain &lt;b&gt; &amp;amp; &#233;&#x1F642; &am": "plain <b> &amp; é🙂 &am",
        "<title>T</title><p> a\n\t<b>b</b>c&nbsp; d <!-- e --><br>f<p><b>g<p>h": "a bc d\nf\ng\nh",
        "<ul><li>a<ul><li>b</ul><li>c</ul>": "a\nb\nc",
        "<table><tr><td>d<td>e<tr><td>f</table>": "d\ne\nf",
        """<header><h1>Site</h1></header><div>Stray</div><main><div>Crumbs</div><article>
        <header><h1>Title</h1></header><p>Text with a <a href=x>link</a>.
        <div class=inline-ad>Buy</div>
        <p hidden>Gone</p><form><label>Mail</label></form><p>More</p><footer>Tags</footer></article>
        <section id=readerComments><article><p>First!</article></section></main>
        <aside><article>Teaser</article></aside>""": "Title\nText with a link.\nMore",
        "<form><div class='has-sidebar'><h1>Title</h1><p>Text</div></form>": "Title\nText",
        "<div><a>Home</a> | <a>Archive</a></div><div class=cookie-bar>OK?</div><p>Text": "Text",
        "</div></b><![if x]><p>a<![bad[ ]]></span><p class='": "a",
        "<div><h1>Title</h1><p>The story</div><div><p>Its end": "Title\nThe story\nIts end",
        "<article><h1>A</h1>b <i class=ad>c</i><article>d</article></article><article>e": "A\nb",
        "<body class=sidebar-left><div class=post-header>Title</div>Text": "Title\nText",
        f"&#{'0' * 5000}65;&#{'9' * 5000};": "A\N{REPLACEMENT CHARACTER}",
        "<div>" * 20_000 + "deep": "deep",
        f"<article><p>{long_text}<p>{long_text}": f"{long_text}\n{long_text}",
    }
    pages = [(f"https://site{i}.example/", html) for i, html in enumerate(cases)]
    assert extract_texts(spark, pages) == list(cases.values())


def test_article_sections_are_preserved_regardless_of_length_attributes_or_links(spark):
    full_text = "Title\nA first part that is much the longer one\nEnd"
    title = "<h1>Title</h1>"
    intro = f"<p>{full_text.splitlines()[1]}</p>"
    end = "<p>End</p>"
    h2_article = f"<h2>Title</h2>{intro}{end}"
    layouts = [
        f"<main><section>{title}{intro}</section><section>{end}</section></main>",
        f"<article>{title}<section id=related-work>{intro}</section><div id=social-history>{end}",
        f"<article class='post comments-open'>{h2_article}</article><div class=comment-list>Me too",
        f"<article class='post sponsored'>{h2_article}</article>",
        f"<article><article>{h2_article}</article></article>",
        f"<form><div class=header><h1>Site</h1>Motto</div>{h2_article}<form><p>Mail</form></form>",
        f"<div class=content-sidebar-wrap>{title}{intro}{end}<div class=sidebar><h2>More</h2>Links",
        f"<div>{title}{intro}{end}</div><article><h2><a href=x>Teaser</a></h2><p>Read on</article>",
        f"{title}<article>{intro}{end}</article>",
        f"{title}<main>{intro}<h2 id=navigation>End</h2></main><div>Stray</div>",
        f"{title}<div><a href=x>A first part that is much the longer</a> one</div><p><a href=y>End",
    ]
    pages = [(f"https://site{i}.example/", html) for i, html in enumerate(layouts)]
    assert dict(zip(layouts, extract_texts(spark, pages))) == dict.fromkeys(
        layouts, full_text
    )


def test_shared_body_is_preserved_and_page_without_article_is_empty(spark):
    articles = [f"Title {i}\n{generate_prose(max(i, 2), 30)}" for i in range(53)]
    for tag in ("article", "div"):
        bodies = [
            "<h1>{}</h1><div><p>{}</div>".format(*text.split("\n")) for text in articles
        ]
        page_template = (
            f"<div>Gazette</div><{tag}>{{}}</{tag}><div>Copyright Gazette</div>"
        )
        pages = [("//a.example", page_template.format(body)) for body in (*bodies, "")]
        assert extract_texts(spark, pages) == [*articles, ""]


def test_unmarked_template_detection_matches_brute_force_subtree_counts(spark):
    rng = random.Random(6)
    thresholds = TemplateThresholds()

    def generate_tree(depth: int, pool: list) -> tuple:
        if pool and rng.random() < 0.5:
            return pool[int(rng.random() ** 3 * len(pool))]
        if depth == 0 or rng.random() < 0.3:
            return rng.choice(["p", "div"]), generate_prose(rng.random(), 3)
        return "div", *(
            generate_tree(depth - 1, pool) for _ in range(rng.randint(1, 3))
        )

    def collect_subtrees(node: tuple) -> set:
        return {node}.union(
            *(collect_subtrees(child) for child in node[1:] if isinstance(child, tuple))
        )

    def render_html(node: tuple | str) -> str:
        inner = "" if isinstance(node, str) else "".join(map(render_html, node[1:]))
        return (
            f"<{node[0]} id=n{rng.randrange(99)}>{inner}</{node[0]}>" if inner else node
        )

    def extract_lines(node: tuple | str, template: set) -> list[str]:
        if isinstance(node, str) or node in template:
            return [node] * isinstance(node, str)
        return [line for child in node[1:] for line in extract_lines(child, template)]

    pages = []
    expected = []
    pool = [generate_tree(2, []) for _ in range(30)]
    for n_pages in (2, 3, 10, 40):
        rng.shuffle(pool)
        site = [
            ("body", f"Page {i}", *(generate_tree(2, pool) for _ in range(5)))
            for i in range(n_pages)
        ]
        counts = Counter(node for page in site for node in collect_subtrees(page))
        min_counts = {
            "p": thresholds.prose_share * n_pages,
            "div": thresholds.box_share * n_pages,
            "body": 0,
        }
        template = {
            node
            for node, n in counts.items()
            if n >= max(thresholds.min_pages, min_counts[node[0]])
        }
        pages += [(f"//site{n_pages}.example", render_html(page)) for page in site]
        expected += ["\n".join(extract_lines(page, template)) for page in site]
    assert len(template) > 5 and extract_texts(spark, pages) == expected


def test_preserves_duplicate_rows_and_null_ids(spark):
    rows = [(None, "https://a.example/", "<p>Same")] * 4
    pages_df = make_dataframe(spark, "page_id long, url string, html string", rows)
    assert (
        tuples(extract_main_text(pages_df))
        == [(None, "https://a.example/", "Same", 0)] * 4
    )
