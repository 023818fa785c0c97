import itertools
import math

import pytest

from sparecast.llm.html_extract import default_model, extract_main_text, marginals


def test_messages_give_exact_probabilities():
    parents, own, pair = [-1, 0, 0, 1, 1], [0.3, -1.0, 2.0, 0.5, -0.2], [[2.0, 0.3], [0.7, 1.5]]
    weight = {}
    for labels in itertools.product((0, 1), repeat=5):
        weight[labels] = math.exp(sum(w for w, y in zip(own, labels) if y)) * math.prod(pair[labels[p]][y] for p, y in zip(parents[1:], labels[1:]))
    total = sum(weight.values())
    chances, _ = marginals(parents, own, pair)
    for at, chance in enumerate(chances):
        assert chance == pytest.approx(sum(w for labels, w in weight.items() if labels[at]) / total)


TEXT = "The ferry left at noon, and nobody on the pier had seen the man with the red bag."
#: Layouts that the training pages do not have in this form.
PAGES = {
    f"<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>{TEXT}<p>So  it\n<b>is</b>.<script>x</script><!-- no --></article><footer>c</footer>": f"A & B {TEXT} So it is.",
    f"<div class='menu'><ul><li><a href=/>One</a><li><a href=/>Two</a></ul></div><div id='content'><p>{TEXT}</p><p>{TEXT}</p></div><div class='comments'><p>{TEXT}</p></div>": f"{TEXT} {TEXT}",
    "": "",
    None: "",
    "<<<>": None,
}


def test_main_text(spark):
    pages = spark.createDataFrame([(p, "t") for p in PAGES], "html string, text string")
    found = {r.doc.html: r.text for r in extract_main_text(pages).collect()}
    assert all(found[page] == text for page, text in PAGES.items() if text is not None)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_deep_pages():
    """Elements nested far deeper than any real page are no error."""
    assert TEXT in default_model().main_text("<article>" + "<div>" * 5 + f"<p>{TEXT}</p>")
    assert isinstance(default_model().main_text("<article>" + "<div>" * 5000 + f"<p>{TEXT}</p>"), str)


def test_broken_markup():
    """Markup that browsers accept is no error, and a page of unfinished tags takes no longer than others."""
    article = f"<article><p>{TEXT}</p></article>"
    for odd in ("<![if !IE]>", "<![%]", "<![a[b]]>", "<!x", "<?x", "<a <a <a", "<!-- never closed"):
        assert TEXT in default_model().main_text(article + odd)
    assert default_model().main_text(f"<article><![%]><p>{TEXT}</p></article>") == TEXT
    for many in ("<a ", "<!--", "<div>", "<li>"):
        assert isinstance(default_model().main_text(many * 20_000), str)


MENU = "<nav><ul><li><a href=/>Home</a></li><li><a href=/x>News</a></li></ul></nav>"
LINKS = "<ul><li><a href=/a>The whole report as a table</a></li><li><a href=/b>Minutes of the second meeting</a></li></ul>"
CITED = "The whole report as a table Minutes of the second meeting"


@pytest.mark.parametrize(
    "page, text",
    [
        (f"{MENU}<datalist><option value=a><option value=b></datalist><article><h1>A</h1><p>{TEXT}</p></article>", f"A {TEXT}"),
        (f"{MENU}<div><object data=x></div><article><h1>A</h1><p>{TEXT}</p></article>", f"A {TEXT}"),
        (f"{MENU}<article><p>{TEXT}</p><p><select><option>a<option>b</p><p>{TEXT}</p></article>", f"{TEXT} {TEXT}"),
    ],
)
def test_unclosed_elements_without_text_end_with_those_around_them(page, text):
    assert default_model().main_text(page) == text


@pytest.mark.parametrize(
    "page, text",
    [
        (f"{MENU}<article><h1><a href=/a>The man with the red bag</a></h1><p>{TEXT}</p></article><footer>c</footer>", f"The man with the red bag {TEXT}"),
        (f"{MENU}<article><h1>A</h1><p>{TEXT}</p><p><a href=/r>Read the whole report of the harbour office</a></p><p>{TEXT}</p></article>", f"A {TEXT} Read the whole report of the harbour office {TEXT}"),
        (f"{MENU}<article><h1>A</h1><p>{TEXT}</p>{LINKS}<p>{TEXT}</p></article><footer>{LINKS}</footer>", f"A {TEXT} {CITED} {TEXT}"),
        (f"{MENU}<div class=content><h2><a href=/a>The man</a></h2><p>{TEXT}</p>{LINKS}</div><div class=sidebar>{LINKS}</div>", f"The man {TEXT} {CITED}"),
        (f"{MENU}<main><article><p>{TEXT}</p><aside>{LINKS}</aside><p>{TEXT}</p><div class=related>{LINKS}</div></article></main>", f"{TEXT} {TEXT}"),
        (f"<div>{LINKS}</div><div><p>{TEXT}</p><p>{TEXT}</p></div><div>{LINKS}</div>", f"{TEXT} {TEXT}"),
    ],
)
def test_links_of_an_article_are_text_and_those_around_it_are_not(page, text):
    assert default_model().main_text(page) == text
