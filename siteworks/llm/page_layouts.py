"""Made-up web pages whose main text is known, to learn layouts from.

Pages vary in their markup, the names of their classes, the length of article and
surroundings, and in how much the markup gives away. Every piece of main text
starts with a mark character.
"""

from __future__ import annotations

from random import Random

MARK = "\x01"

_MAIN_NAMES = ["article", "content", "post-content", "entry-content", "story-body", "main", "article-body", "page-text"]
_SIDE = {
    "menu": (["nav", "div", "ul"], ["nav", "menu", "main-nav", "navbar", "breadcrumbs"]),
    "header": (["header", "div"], ["header", "site-header", "masthead", "top-bar"]),
    "footer": (["footer", "div"], ["footer", "site-footer", "copyright", "legal"]),
    "sidebar": (["aside", "div", "section"], ["sidebar", "widget", "related", "recommended"]),
    "notice": (["div", "section", "dialog"], ["cookie-notice", "consent", "gdpr-banner", "notice", "popup"]),
    "advert": (["div", "aside", "section"], ["ad", "ads", "advert", "sponsored", "promo-box", "ad-slot"]),
    "form": (["form", "div"], ["newsletter", "search-form", "login", "subscribe", "signup"]),
    "comments": (["section", "div", "ul"], ["comments", "comment-list", "discussion", "replies"]),
}


def words(random: Random, n: int) -> str:
    """Invented prose of ``n`` words."""
    text = []
    for i in range(n):
        word = "".join(random.choice("aeiourstnlmdk") for _ in range(random.randint(2, 9)))
        text.append(word + random.choice([".", ","] if random.random() < 0.3 else [""] * 2) if i < n - 1 else word + ".")
    return " ".join(text).capitalize()


def _named(random: Random, tags: list[str], names: list[str], inner: str, bare: float = 0.2) -> str:
    tag = random.choice(tags)
    name = "" if random.random() < bare else f' {random.choice(["class", "id"])}="{random.choice(names)}"'
    return f"<{tag}{name}>{inner}</{tag}>"


def _surroundings(random: Random, kind: str) -> str:
    links = "".join(f'<li><a href="/x">{words(random, random.randint(1, 4))}</a></li>' for _ in range(random.randint(2, 9)))
    prose = words(random, random.randint(3, 45))
    inner = {
        "menu": f"<ul>{links}</ul>",
        "header": f'<a href="/">{words(random, 2)}</a>' + (f"<p>{words(random, 6)}</p>" if random.random() < 0.5 else ""),
        "footer": random.choice([f"&copy; {prose}", f"<p>{prose}</p><ul>{links}</ul>"]),
        "sidebar": random.choice([f"<h3>{words(random, 3)}</h3><ul>{links}</ul>", f"<h3>{words(random, 3)}</h3><p>{prose}</p>"]),
        "notice": random.choice([prose, f"<p>{prose}</p>", f'{prose} <a href="/p">{words(random, 2)}</a>']),
        "advert": random.choice([prose, f"<p>{prose}</p>", f'<a href="/buy">{prose}</a>']),
        "form": f"<label>{words(random, 2)}</label><input name='q'><p>{words(random, random.randint(2, 12))}</p>",
        "comments": "".join(f'<div class="comment"><b>{words(random, 1)}</b><p>{words(random, random.randint(3, 60))}</p></div>'
                            for _ in range(random.randint(1, 8))),
    }[kind]
    return _named(random, *_SIDE[kind], inner, bare=0.0 if kind in ("comments", "advert", "notice") else 0.2)


def _main_text(random: Random) -> str:
    parts = [f"<h1>{MARK}{words(random, random.randint(2, 10))}</h1>"] if random.random() < 0.9 else []
    for _ in range(random.choice([1, 2, 4, 8, 20])):
        text = MARK + words(random, random.choice([1, 2, 5, 15, 40, 100, 250]))
        parts.append(random.choices([
            f"<p>{text}</p>", f"<p><b>{text}<br>", f'<p>{text} <a href="/l">{MARK}{words(random, 2)}</a> {MARK}{words(random, 5)}</p>',
            f"<h2>{MARK}{words(random, 4)}</h2><p>{text}</p>", f"<blockquote>{text}</blockquote>",
            "<ul>" + "".join(f"<li>{MARK}{words(random, random.randint(2, 15))}</li>" for _ in range(3)) + "</ul>",
            f"<table><tr><td>{MARK}{words(random, 2)}</td><td>{MARK}{words(random, 3)}</td></tr></table>",
            f"<div>{text}</div>"], [10, 3, 2, 2, 1, 1, 1, 1])[0])
        if random.random() < 0.06:
            parts.append(_surroundings(random, random.choice(["advert", "sidebar", "form"])))
    return "".join(parts)


def page(seed: int) -> str:
    """One page, the same for the same seed."""
    random = Random(seed)
    text = _main_text(random)
    inside = _surroundings(random, "comments") if random.random() < 0.15 else ""
    main = _named(random, random.choices([["article"], ["main"], ["div"], ["section"]], [5, 2, 3, 1])[0], _MAIN_NAMES,
                  text + inside, bare=0.5)
    before = [_surroundings(random, k) for k in ("header", "menu", "notice", "advert", "sidebar") if random.random() < 0.5]
    after = [_surroundings(random, k) for k in ("sidebar", "advert", "comments", "form", "notice", "footer") if random.random() < 0.5]
    inner = "".join([*before, main, *after])
    if random.random() < 0.3:
        inner = f'<div class="{random.choice(["wrapper", "page", "container"])}">{inner}</div>'
    html = f"<!DOCTYPE html><html><head><title>{words(random, 4)}</title></head><body>{inner}</body></html>"
    return html[:html.rfind("</")] if random.random() < 0.1 else html
