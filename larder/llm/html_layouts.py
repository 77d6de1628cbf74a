"""Making labelled pages to learn from: known text in many kinds of layout."""

from __future__ import annotations

from html import escape
from random import Random

# Containers as element and class.  Text of the first kind belongs to the article.
ARTICLE = [("article", ""), ("article", "post"), ("main", ""), ("div", "content"), ("div", "post-body entry"),
           ("section", "article-text"), ("div", "story"), ("div", "main"), ("div", ""), ("td", "")]
BEFORE = [("nav", ""), ("div", "menu"), ("div", "navbar"), ("header", ""), ("div", "header"), ("div", "breadcrumb"),
          ("div", "ad"), ("div", "banner advert"), ("div", "cookie notice"), ("section", "alert"), ("form", "search"),
          ("aside", ""), ("div", "sidebar"), ("div", "top-bar login")]
WITHIN = [("div", "ad"), ("aside", "related"), ("div", "share social"), ("form", "newsletter subscribe"), ("div", "advert sponsored"), ("div", "notice")]
BEHIND = [("footer", ""), ("div", "footer copyright"), ("aside", "sidebar"), ("div", "comments"), ("section", "comment reader"),
          ("ol", "comment-list"), ("div", "related"), ("form", "comment-form"), ("div", "widget"), ("nav", "pagination"), ("div", "ad")]


def _wrap(kind: tuple[str, str], inner: str, random: Random) -> str:
    element, name = kind
    attribute = f' {random.choice(["class", "id"])}="{name}"' if name else ""
    return f"<{element}{attribute}>{inner}</{element}>"


def _side(kind: tuple[str, str], texts: list[str], random: Random) -> tuple[str, int]:
    """A container outside the article, with its number of blocks."""
    if any(x in kind[1] for x in ("comment", "notice", "ad", "widget", "related")) and random.random() < 0.6:
        n, element = random.randint(1, 4), random.choice(["p", "p", "li", "td", "dd"])
        return _wrap(kind, "".join(f"<{element}>{random.choice(texts)}</{element}>" for _ in range(n)), random), n
    if random.random() < 0.4:
        return _wrap(kind, random.choice(texts)[: random.randint(10, 120)] + "x", random), 1
    words = [w for w in random.choice(texts).split() if "&" not in w] or ["x"]
    n = random.randint(1, 9)
    items = "".join(f'<li><a href="/{i}">{random.choice(words)}</a></li>' for i in range(n))
    return _wrap(kind, f"<ul>{items}</ul>", random), n


def _short(texts: list[str], random: Random) -> str:
    """A text as in a cell or a short item: a few words or a number."""
    if random.random() < 0.3:
        return f"{random.randint(0, 9999)}{random.choice(['', '%', '.5', ' km'])}"
    words = random.choice(texts).split()
    start = random.randrange(len(words))
    return " ".join(words[start : start + random.randint(1, 6)])


def _group(texts: list[str], random: Random) -> tuple[str, int]:
    """A list, table or picture inside the article, with its number of blocks."""
    line = lambda: random.choice(texts) if random.random() < 0.4 else _short(texts, random)
    n, kind = random.randint(2, 7), random.choice(["ul", "ol", "table", "table", "dl", "figure"])
    if kind == "figure":
        return f'<figure><img src="/{n}.png"><figcaption>{line()}</figcaption></figure>', 1
    if kind == "dl":
        return "<dl>" + "".join(f"<dt>{_short(texts, random)}</dt><dd>{line()}</dd>" for _ in range(n)) + "</dl>", 2 * n
    if kind != "table":
        link = random.random() < 0.15
        return f"<{kind}>" + "".join(f'<li><a href="/{i}">{line()}</a></li>' if link else f"<li>{line()}</li>" for i in range(n)) + f"</{kind}>", n
    wide, caption, body = random.randint(2, 4), random.random() < 0.5, random.choice(["<tbody>", ""])
    row = lambda cell: "<tr>" + "".join(f"<{cell}>{_short(texts, random)}</{cell}>" for _ in range(wide)) + "</tr>"
    head = random.choice(["th", "td"])
    return f"<table>{'<caption>' + line() + '</caption>' if caption else ''}{body}{row(head)}{''.join(row('td') for _ in range(n - 1))}</table>", caption + wide * n


def make_page(texts: list[str], random: Random) -> tuple[str, list[int]]:
    """A page in a random layout, and for each of its blocks whether it is part of the article."""
    texts = [escape(t, quote=False) for t in texts]
    html, labels = "", []
    for kind in random.sample(BEFORE, random.randint(0, 4)):
        part, n = _side(kind, texts, random)
        html, labels = html + part, labels + [0] * n
    inner = f"<h1>{random.choice(texts)[:60]}x</h1>" if random.random() < 0.8 else ""
    own = [1] * bool(inner)
    for _ in range(random.randint(1, 12)):
        if random.random() < 0.08:
            part, n = _side(random.choice(WITHIN), texts, random)
            inner, own = inner + part, own + [0] * n
        if random.random() < 0.12:
            part, n = _group(texts, random)
            inner, own = inner + part, own + [1] * n
        element = random.choices(["p", "h2", "li", "blockquote", "pre"], [20, 2, 2, 1, 1])[0]
        text = random.choice(texts)
        text = text[: random.choice([8, 30, 80])] + "x" if element == "h2" or random.random() < 0.15 else text
        text = random.choices([text, f"<b>{text}<br>", f'<a href="#">{text}</a>'], [12, 2, 1])[0]
        inner += f"<{element}>{text}" + f"</{element}>" * (element != "p" or random.random() < 0.8)
        own.append(1)
    article = _wrap(random.choice(ARTICLE), inner, random)
    html, labels = html + (f"<div>{article}</div>" if random.random() < 0.3 else article), labels + own
    for kind in random.sample(BEHIND, random.randint(0, 4)):
        part, n = _side(kind, texts, random)
        html, labels = html + part, labels + [0] * n
    return f"<html><head><title>x</title></head><body>{html}</body></html>", labels
