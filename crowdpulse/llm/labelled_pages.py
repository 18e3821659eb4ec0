"""Hand-labelled page layouts from which the main-text extractor learns.

Each layout lists page regions in order. A region is a piece of HTML with places for
text, and whether it belongs to the page's main text. ``labelled_pages`` fills the
layouts with filler words of varying length. The regions cover common ways to mark up
articles, menus, sidebars, notices, adverts, forms and reader comments, with and without
telling tag names, class names and identifiers.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

# {t}: a few words, {s}: a sentence, {p}: a paragraph.
MAIN = [
    "<article><h1>{t}</h1><p>{p}</p><p>{s}</p><h2>{t}</h2><p>{p}</p></article>",
    "<article class='post'><header><h1>{t}</h1></header><p>{p}</p><ul><li>{s}</li><li>{s}</li></ul><p>{p}</p></article>",
    "<main><h1>{t}</h1><div><p>{p}</p><p>{p} <a href='/x'>{t}</a> {s}</p></div><blockquote>{s}</blockquote></main>",
    "<div id='content'><h1>{t}</h1><p>{p}</p><p>{s}</p><table><tr><td>{t}</td><td>{s}</td></tr></table></div>",
    "<div class='entry-content'><p>{p}</p><pre>{s}</pre><p>{p}</p></div>",
    "<div><h1>{t}</h1><p>{p}</p><p>{p}</p><p>{s}</p></div>",
    "<section class='story-body'><h2>{t}</h2><p>{s}</p><p>{p}</p><ol><li>{s}</li><li>{p}</li></ol></section>",
    "<article><h1>{t}</h1><p>{t}.</p></article>",
    "<article><h1>{t}</h1><p><b>{s}<br><p>{p}</p><p>{t}</p></article>",
    "<div class='article'><p>{p}<p>{s}<p>{p}</div>",
    "<article><p>{s}</p></article>",
    "<article><h1>{t}</h1><p>{p}</p><figure><img src='/i'><figcaption>{s}</figcaption></figure><p>{p}</p></article>",
    "<div><div>{t}</div><div>{p}</div><div>{p}</div></div>",
    "<div><div>{p}</div><div>{p}</div></div>",
]
BEFORE = [
    "<nav><ul><li><a href='/a'>{t}</a></li><li><a href='/b'>{t}</a></li><li><a href='/c'>{t}</a></li></ul></nav>",
    "<nav><ul><li><a href='/a'>{t}</a></li></ul></nav>",
    "<header><h1><a href='/'>{t}</a></h1><p>{t}</p></header>",
    "<header class='site-header'><div>{t}</div><ul><li><a href='/a'>{t}</a></li></ul></header>",
    "<div id='menu'><a href='/a'>{t}</a> <a href='/b'>{t}</a> <a href='/c'>{t}</a></div>",
    "<div class='breadcrumb'><a href='/a'>{t}</a> &gt; <span>{t}</span></div>",
    "<div class='cookie-notice'><p>{s}</p><button>{t}</button></div>",
    "<div id='consent' role='dialog'><p>{p}</p></div>",
    "<div class='ad'>{s}</div>",
    "<div class='ad'>{p}</div>",
    "<div class='advert banner'><p>{s}</p></div>",
    "<div class='alert'>{s}</div>",
    "<form action='/find'><label>{t}</label><input name='q'><p>{t}</p></form>",
]
AFTER = [
    "<footer>&copy; {s}</footer>",
    "<footer><p>{s}</p><ul><li><a href='/a'>{t}</a></li></ul></footer>",
    "<div id='footer'><p>&copy; {t}</p></div>",
    "<aside><h3>{t}</h3><p>{s}</p></aside>",
    "<aside class='sidebar'><h2>{t}</h2><ul><li><a href='/a'>{s}</a></li><li><a href='/b'>{t}</a></li></ul></aside>",
    "<div class='related'><h3>{t}</h3><ul><li><a href='/a'>{s}</a></li></ul></div>",
    "<div class='sidebar'><p>{p}</p></div>",
    "<section id='comments'><h2>{t}</h2><div class='comment'><p>{p}</p></div><div class='comment'><p>{s}</p></div></section>",
    "<div class='comments'><ol><li><b>{t}</b><p>{p}</p></li><li><p>{s}</p></li></ol></div>",
    "<div class='sponsored'><a href='/a'>{s}</a></div>",
    "<form class='newsletter'><p>{s}</p><input name='mail'></form>",
    "<div class='share'><a href='/a'>{t}</a> <a href='/b'>{t}</a></div>",
]
# Regions inside an article that are not its text.
INSIDE = [
    "<div class='ad'>{s}</div>", "<aside><p>{s}</p></aside>", "<div class='share'><a href='/a'>{t}</a></div>",
    "<nav><a href='/a'>{t}</a></nav>", "<form><p>{t}</p></form>", "<section class='comments'><p>{p}</p></section>",
    "<footer><p>{s}</p></footer>",
]
SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi zo".split()


def labelled_pages(count: int = 300, seed: int = 11) -> Iterator[str]:
    """Pages as HTML; ``data-main`` marks where main text starts (``1``) or is interrupted (``0``)."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high)))

    def sentence() -> str:
        return words(4, 18).capitalize() + rng.choice([".", ".", "!", ""])

    def fill(region: str, main: str) -> str:
        parts = region.replace(">", f" data-main='{main}'>", 1).split("{")
        made = {"t": lambda: words(1, 6), "s": sentence, "p": lambda: " ".join(sentence() for _ in range(rng.randint(2, 9)))}
        return parts[0] + "".join(made[p[0]]() + p[2:] for p in parts[1:])

    for _ in range(count):
        main = fill(rng.choice(MAIN), "1")
        if rng.random() < 0.3:
            end = main.rindex("</")
            main = main[:end] + fill(rng.choice(INSIDE), "0") + main[end:]
        regions = [fill(r, "0") for r in rng.sample(BEFORE, rng.randint(0, 4))] + [main]
        regions += [fill(r, "0") for r in rng.sample(AFTER, rng.randint(0, 4))]
        body = "".join(regions)
        if rng.random() < 0.3:
            body = f"<div class='{rng.choice(['wrapper', 'page', 'container'])}'>{body}</div>"
        yield f"<html><head><title>{words(2, 6)}</title></head><body>{body}</body></html>"
