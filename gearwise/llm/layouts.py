"""Made-up web pages with known article blocks, for training the block labeller.

Every page draws its layout anew: the elements and class names that hold the
article, which surroundings it has, and how marked up they are.  The words are
random syllables with some of the phrases that such surroundings use.
"""

from __future__ import annotations

import random

SYLLABLES = ("an ber cion de el en er es ge in la le lich ment mi no ou pa que re sch st ta th ti tion ue un "
             "ver vi wa zu").split()
#: Phrases that menus, notices, forms and footers use.
PHRASES = {
    "menu": "Home|News|About us|Contact|Archive|Products|Login|Sign up|Search|Next|Previous|Top|Kontakt|Accueil",
    "notice": "We use cookies to improve your experience.|Accept all cookies|Please enable JavaScript.|"
              "Subscribe to our newsletter!|This site uses cookies. Learn more.|Breaking: read our live coverage.",
    "footer": "© 2024 All rights reserved.|Privacy policy|Terms of use|Imprint|Powered by open source software|"
              "© Example Media",
    "form": "Your name|E-mail address|Send|Leave a comment|Search this site|Password|Submit",
    "side": "Related articles|Most read|Popular posts|Share this|Tags|Follow us|Advertisement|Sponsored",
    "comment": "Great article, thanks!|I don't agree with this.|Reply|Posted by|2 comments|Thanks for sharing.",
}
PARTS = {
    "menu": [("nav", ""), ("div", "menu"), ("div", "navbar"), ("ul", "nav"), ("header", ""), ("div", "breadcrumb")],
    "notice": [("div", "cookie-notice"), ("div", "banner"), ("section", "newsletter"), ("div", "alert"), ("aside", "")],
    "footer": [("footer", ""), ("div", "footer"), ("div", "site-footer"), ("div", "copyright")],
    "form": [("form", ""), ("div", "search"), ("form", "login")],
    "side": [("aside", ""), ("div", "sidebar"), ("div", "related"), ("section", "widget"), ("div", "share")],
    "comment": [("section", "comments"), ("div", "comment-list"), ("div", "comments"), ("ol", "commentlist")],
    "ad": [("div", "ad"), ("div", "ads"), ("div", "advert"), ("aside", "sponsored"), ("ins", "adsbygoogle")],
}
HOLDERS = [("article", ""), ("article", "post"), ("main", ""), ("div", "content"), ("div", "article-body"),
           ("div", "entry-content"), ("div", "post"), ("section", "story"), ("div", "")]


def made_up_page(draw: random.Random) -> tuple[str, list[bool]]:
    """A page and, for each of its text blocks, whether it belongs to the article."""
    labels: list[bool] = []

    def sentence(longest: int) -> str:
        words = ["".join(draw.choices(SYLLABLES, k=draw.choice((1, 1, 2, 3)))) for _ in range(draw.randint(1, longest))]
        if draw.random() < 0.1:
            words = [word + draw.choice(("&amp;", "%%", "!!", "###")) for word in words]
        return " ".join(words).capitalize() + draw.choice((".", ".", ".", "!", ""))

    def text(longest: int, sentences: int) -> str:
        return " ".join(sentence(longest) for _ in range(draw.randint(1, sentences)))

    def element(kind: tuple[str, str], inside: str) -> str:
        name, named = kind
        attribute = f' {draw.choice(("class", "class", "id"))}="{named}"' if named else ""
        return f"<{name}{attribute}>{inside}</{name}>"

    def surroundings(part: str) -> str:
        inside = []
        for _ in range(draw.randint(1, 7) if part in ("menu", "side", "comment") else draw.randint(1, 3)):
            own = part in PHRASES and draw.random() < 0.5
            words = draw.choice(PHRASES[part].split("|")) if own else text(
                3 if part in ("menu", "form") else 14, 1 if part in ("menu", "form") else 3)
            linked = draw.random() < {"menu": 0.95, "side": 0.6, "footer": 0.4}.get(part, 0.1)
            words = f'<a href="/{len(labels)}">{words}</a>' if linked else words
            inside.append(element((draw.choice(("li", "li", "div") if part == "menu" else ("p", "div", "li")), ""), words))
            labels.append(False)
        if len(inside) == 1 and draw.random() < 0.6:
            return element(draw.choice([k for k in PARTS[part] if k[0] != "ins"]), inside[0].split(">", 1)[1].rsplit("<", 1)[0])
        return element(draw.choice([k for k in PARTS[part] if k[0] != "ins"]), "".join(inside))

    def article() -> str:
        inside = []
        if draw.random() < 0.85:
            inside.append(f"<h1>{text(12, 1)}</h1>")
            labels.append(True)
        for _ in range(draw.choice((1, 2, 4, 8, 15))):
            if draw.random() < 0.06 and inside:
                inside.append(surroundings(draw.choice(("ad", "side", "notice"))))
            kind = draw.choices(("p", "h2", "li", "blockquote", "pre"), (20, 1.5, 1.5, 1, 0.5))[0]
            words = text(16, 1 if kind == "h2" else draw.choice((1, 3, 9)))
            if draw.random() < 0.1:
                words = f'<b>{words}</b> <a href="/x">{sentence(2)}</a>'
            inside.append(f"<{kind}>{words}" + ("" if kind == "p" and draw.random() < 0.1 else f"</{kind}>"))
            labels.append(True)
        return element(draw.choice(HOLDERS), "".join(inside))

    before = [part for part in ("menu", "notice", "ad", "form", "side") if draw.random() < (0.8 if part == "menu" else 0.3)]
    after = [part for part in ("side", "comment", "form", "ad", "menu", "footer")
             if draw.random() < (0.8 if part == "footer" else 0.25)]
    body = [surroundings(part) for part in before]
    body += [article()] if draw.random() < 0.97 else []
    body += [surroundings(part) for part in after]
    return f"<!DOCTYPE html><html><head><title>{sentence(8)}</title></head><body>{''.join(body)}</body></html>", labels


def made_up_pages(number: int, seed: int = 5) -> list[tuple[str, list[bool]]]:
    draw = random.Random(seed)
    return [page for page in (made_up_page(draw) for _ in range(number)) if page[1]]
