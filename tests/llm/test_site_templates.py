from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm import site_templates
from tabwright.llm.main_text import extract_article_text, get_subtree_digests
from tabwright.llm.page_outline import PageOutline
from tabwright.llm.site_templates import extract_main_text, learn_templates
from tests.llm import prose

SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = '<p> </p> <div </div> <li> <h1> <a> <!-- > " = &#0; &#xD800; x <svg> <article>'.split()


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a &amp;\n b&#233;<b>c</b>d<br>e<p> <p>f &lt;p&gt; 1 < 2",
            ["a & bécd e", "f <p> 1 < 2"],
        ),
        (
            '<title>t</title><script>a="</p>"</script><!-- <p>c --><p title="a>b">x',
            ["x"],
        ),
        (
            "<header>h</header><nav>n</nav><p>x</p><form>f</form><aside>a</aside><footer>f",
            ["x"],
        ),
        (
            '<p>x <span class="ad">buy</span> y<button>b</button></p><div id="userComments">c',
            ["x y"],
        ),
        (
            "<div>out</div><article><header><h1>t</h1></header>x<footer>f</footer></article>",
            ["t", "x"],
        ),
        (
            "<article><ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table>",
            list("abcde"),
        ),
        (
            "<form><div class='sidebar-layout'><h1>t</h1><p>body text</p></div></form>",
            ["t", "body text"],
        ),
        (
            "<div><a href=/>home</a></div><div><h1>t</h1><p>body text</div><div>rest",
            ["t", "body text"],
        ),
        (
            "<main><p>x</p><p hidden>y</p><section class=comments><article>a long remark",
            ["x"],
        ),
        (
            "<article class=comments-open><h1>t</h1><h2 id=related-work>r</h2>x",
            ["t", "r", "x"],
        ),
        (
            "<div id=header>site</div><div class=c3ad91>x</div><div class=ad2>buy</div>",
            ["x"],
        ),
        ("<article>x<div><h3>2 Comments</h3><p>a remark</div></article>", ["x"]),
        (
            "<div><h1>t</h1>x</div><div>" + "<div><p>name<p>a long remark</div>" * 2,
            ["t", "x"],
        ),
        (
            "<div>ad</div><div>" + "<p>a long paragraph" * 3 + "</div>",
            ["a long paragraph"] * 3,
        ),
        ("<nav>only a menu</nav>", []),
        ("no markup at all", ["no markup at all"]),
        pytest.param("<div>" * 20_000 + "deep", ["deep"], id="deeply nested"),
    ],
)
def test_extracts_article_text_without_template(markup, blocks):
    assert extract_article_text(PageOutline(markup), {}) == "\n\n".join(blocks)


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    outline = PageOutline("".join(fragments))
    extract_article_text(
        outline, dict.fromkeys(get_subtree_digests(outline)[::2], False)
    ).encode()


def make_non_semantic_page(n, site):
    """Return HTML with no semantic markup to identify boilerplate, and its expected article text."""
    blocks = [f"Title {n}", prose.text(n, 60), *["An often quoted line."] * (n % 3 > 0)]
    body = "".join(f"<p>{block}</p>" for block in blocks[1:])
    comments = "".join(
        f'<div class="r"><p>Reader {n}{k}<p>{prose.text(-n, 90)}</div>' for k in "ab"
    )
    promo = f'<div class="q">{site} has an offer</div>' * (n % 4 > 0)
    markup = (
        f"<div><h1>{site} daily</h1></div><div><h1>{blocks[0]}</h1>{promo}{body}"
        f"<p>Thanks for reading {site}.</p><h3>Your say</h3>{comments}</div>"
        f"<div><p>{prose.text(site, 200)}</p></div>"
    )
    return markup, "\n\n".join(blocks)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_removes_boilerplate_per_host(docs, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(site_templates, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    sites = ["big"] * 60 + ["small"] * 8
    url_formats = ["https://{}.example.org/a", "http://user@{}.EXAMPLE.org:80?b"]
    pages = [make_non_semantic_page(n, site) for n, site in enumerate(sites)]
    rows = [
        (n, url_formats[n % 2].format(site), pages[n][0])
        for n, site in enumerate(sites)
    ]
    rows += [
        (99, "https://other.example.org", "<div><p>Thanks for reading big.</p></div>")
    ]
    actual = prose.collect_by_id(extract_main_text(docs(rows, SCHEMA)))
    assert [actual[n].text for n in range(len(sites))] == [text for _, text in pages]
    assert actual[99].text == "Thanks for reading big."

    markup, text = make_non_semantic_page(500, "big")
    unseen_df = docs([(500, "https://big.example.org/new", markup)], SCHEMA)
    assert (
        extract_main_text(unseen_df, learn_templates(docs(rows, SCHEMA))).first().text
        == text
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_removes_boilerplate_per_site_section(docs, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(site_templates, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    # The pages are synthetic test data.
    page_format = (
        "<article><p>{}</p><p>A notice for {}.</p><p>Thanks for reading.</p></article>"
    )
    rows = [
        (
            n,
            f"https://example.org/{section}/{n}",
            page_format.format(prose.text(n, 40), section),
        )
        for n, section in enumerate(["en", "de", "fr"] * 12)
    ]
    rows += [
        (n, f"https://example.org/few/{n}", page_format.format(n, "en"))
        for n in (36, 37, 38)
    ]
    actual = prose.collect_by_id(extract_main_text(docs(rows, SCHEMA)))
    assert [actual[n].text for n in range(36)] == [prose.text(n, 40) for n in range(36)]
    assert all(actual[n].text == f"{n}\n\nA notice for en." for n in (36, 37, 38))


def test_handles_edge_case_rows_and_host_with_duplicate_pages(docs):
    long_text = prose.text(0, 40_000)
    url = "https://copies.example.org/"
    duplicates = [
        (n, url, f'<div class="ad">{n}</div><p>Same story</p>') for n in (1, 1, 2, 3, 4)
    ]
    rows = [
        *duplicates,
        (5, url, None),
        (6, None, f"<p>{long_text}"),
        (None, "no url", ""),
    ]
    actual = extract_main_text(docs(rows, SCHEMA)).collect()
    expected_texts = ["Same story"] * 5 + ["", long_text, ""]
    assert Counter(map(tuple, actual)) == Counter(
        (*r[:2], t) for r, t in zip(rows, expected_texts, strict=True)
    )
    assert extract_main_text(docs([], SCHEMA)).collect() == []
