"""Article extraction from pages of templates that are made up here."""

import random

import pytest

from tickerlake.llm import articles

SCHEMA = "page_id long, url string, html string, host string, wrapper string, text int"


def prose(n: int) -> str:
    return " ".join(random.choices(["sea", "tide", "coral", "reef", "of", "the", "Ölung"], k=n))


def tagged(title: str, paragraphs: list[str]) -> str:
    """A template that names its parts and leaves tags open."""
    items = "".join(f"<li><a href='/{w}'>{w}</a>" for w in prose(6).split())
    body = "".join(f"<p>{p}" for p in paragraphs)
    return (
        f"<!DOCTYPE html><title>{title}</title><script>if (a<b) document.write('<p>no</p>')</script><style>p{{}}</style>"
        f"<body class='with-sidebar'><header>{prose(3)}</header><nav><ul>{items}</ul></nav><main><h1>{title}</h1>"
        f"<div class='social-share'>{prose(4)}</div>{body}<aside>{prose(9)}</aside><form>{prose(5)}<button>go</button></form></main>"
        f"<section id=comments><p>{prose(40)}</section><!-- <p>{prose(3)}</p> --><footer>&copy; {prose(3)}</footer>"
    )


def plain(title: str, paragraphs: list[str]) -> str:
    """A template without telling names; only its other pages show what belongs to it."""
    links = " | ".join(f'<a href="/{w}">{w}</a>' for w in prose(5).split())
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    return (
        f"<html><body><div class=k1>{links}</div><div class=k2><div class=k3><h2>{title}</h2><div>Read on for free!</div>{body}</div></div>"
        f"<div class=k4><div>{prose(4)}</div></div></body></html>"
    )


@pytest.mark.parametrize("template", [tagged, plain])
def test_articles_come_out_whole(spark, template):
    random.seed(5)
    rows, expected = [], {}
    for page in range(60):
        title, paragraphs = prose(4), [prose(random.choice([5, 80])) for _ in range(random.choice([2, 9]))]
        expected[page] = "\n".join([title, *paragraphs])
        rows.append((page, f"https://Site{page % 2}.example.org/{page}?a=://b", template(title, paragraphs), "x", "y", 1))
    frame = spark.createDataFrame(rows + rows[:3], SCHEMA).repartition(7)
    got = articles.extract_articles(frame).collect()
    assert len(got) == 63 and {r["page_id"]: r["text"] for r in got} == expected


def test_odd_pages(spark):
    pages = {
        1: (None, ""), 2: ("", ""), 3: ("just  text\n here", "just text here"), 4: ("<p>a &amp; b &lt;p&gt; &amp;amp; &#233;&nbsp;c", "a & b <p> &amp; é c"),
        5: ("<article>one<br>two <b>th</b>ree<p>four</article", "one two three\nfour"), 6: ("<script>never closed <p>x</p>", ""),
        7: ("<p>a < b and 3<4</p>", "a < b and 3<4"), 8: ("</div></p><ul><li>x<li>y<ul><li>z</ul></ul>", "x\ny\nz"),
        9: ("<article hidden>no</article><p title='a>b'>yes</p>", "yes"), 10: ("<div>" * 3000 + "deep", "deep"),
        11: ("<p>" + "long " * 300_000, ("long " * 300_000).strip()),
    }
    rows = [(k, None if k % 2 else f"http://h{k}/", page, None, None, None) for k, (page, _) in pages.items()]
    got = {r["page_id"]: r["text"] for r in articles.extract_articles(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {k: text for k, (_, text) in pages.items()}
    assert articles.extract_articles(spark.createDataFrame([], SCHEMA)).count() == 0


def test_wrappers_do_not_depend_on_how_pages_are_grouped():
    random.seed(8)
    found = [
        articles.wrapper_of(list(articles.blocks_of(tagged(prose(3), [prose(9)] * n) + "<h3>x</h3>" * (n % 2))))
        for n in (1, 2, 3, 4)
    ]
    in_turn = found[0].align(found[1]).align(found[2]).align(found[3])
    in_pairs = found[0].align(found[1]).align(found[2].align(found[3]))
    assert str(in_turn) == str(in_pairs)
    assert "(<p>#text</>)+" in str(in_turn) and "<h3>#text</>?" in str(in_turn)
