"""Synthetic web pages with known main text. None shares a layout with the labelled pages."""

import re
from collections.abc import Iterable
from random import Random

from tests.llm.support import make_prose

LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
NAV = f"<nav><ul>{LINKS}</ul></nav>"
FOOTER = "<footer>[-9]</footer>"
BODY = "<p>[+70]</p><p>[+45]</p><p>[+60]</p>"
COMMENTS = "<p>[-90]</p>" * 12
READER_LETTERS = '<div><div><a href="/u">[-2]</a> [-3]</div><p>[-40]</p></div>' * 4

# Placeholders: [+n] is a line of about n words of main text, and [-n] is one of boilerplate.
MISLEADING_LAYOUTS = [
    f'{NAV}<article class="post tag-social-media"><h1>[+6]</h1>{BODY}</article>'
    f'<section class="comments">{COMMENTS}</section>',
    f'<article class="social-media"><h1>[+6]</h1>{BODY}</article><div id="comments">{COMMENTS}',
    f"{NAV}<main><article><h1>[+6]</h1>{BODY}</article>"
    "<article><h2>[+4]</h2><p>[+50]</p></article>",
    f"<main><article><h2>[+6]</h2>{BODY}</article><article><h2>[+6]</h2>{BODY}</article></main>",
    f"<main><article>{BODY}</article><article><p>[+40]</p><p>[+30]</p></article></main>{FOOTER}",
    f'{NAV}<div class="content-sidebar-wrap"><div><h2>[+6]</h2>{BODY}</div>'
    f'<div class="sidebar"><h3>[-2]</h3><p>[-30]</p></div></div>{FOOTER}',
    f'<div class="content-sidebar-wrap"><article><h2>[+6]</h2>{BODY}</article></div>',
    f"<form>{NAV}<div><h2>[+6]</h2>{BODY}</div>{FOOTER}</form>",
    f"<form><article><h2>[+6]</h2>{BODY}</article></form>",
    f'{NAV}<div class="post category-advertising"><h2>[+6]</h2>{BODY}</div>{FOOTER}',
    f'{NAV}<div class="sidebar"><h1>[+6]</h1>{BODY}</div>{FOOTER}',
    f'{NAV}<div class="comment"><h1>[+6]</h1>{BODY}</div>{FOOTER}',
    f'{NAV}<article><h1>[+6]</h1>{BODY}<section id="discussion"><h2>[+1]</h2><p>[+60]</p></section>'
    f'<section id="related-work"><h2>[+2]</h2><p>[+60]</p></section></article>{FOOTER}',
    f"{NAV}<article><p>[-8]</p></article><div><h1>[+6]</h1>{BODY}</div>{FOOTER}",
    f"{NAV}<div><h1>[+6]</h1>{BODY}</div><article><p>[-12]</p></article>{FOOTER}",
    f'{NAV}<article><h1>[+6]</h1>{BODY}<span class="advert">[-7]</span>{BODY}</article>',
    f'{NAV}<article><h1>[+6]</h1>{BODY}<div class="kommentare">{COMMENTS}</div></article>',
    f'{NAV}<div><h1>[+6]</h1>{BODY}</div><div class="zuschriften">{READER_LETTERS}</div>',
]

_CARD = '<div><a href="/c"><img src="c.png"><h4>[-7]</h4></a><span>[-3]</span></div>'
_ROW = "<tr><td>[+2]</td><td>[+3]</td></tr>"
_REPLY = '<li><article><footer><a href="/u">[-2]</a></footer><div><p>[-35]</p></div></article></li>'
# Layouts of common site types.
COMMON_LAYOUTS = [
    # A blog.
    f'<div id="page"><header class="site-header"><p>[-3]</p>{NAV}</header>'
    '<div class="site-content">'
    '<article><header class="entry-header"><h1>[+8]</h1></header><div class="entry-content">'
    f'{BODY}<h3>[+4]</h3><p>[+25]</p></div><footer class="entry-footer">[-6]</footer></article>'
    f'<div id="comments"><h2>[-5]</h2><ol>{_REPLY * 3}</ol></div></div>{FOOTER}</div>',
    # A news site.
    f'<div role="dialog"><p>[-60]</p></div>{NAV}<main><div><h1>[+11]</h1><p>[+25]</p></div>'
    f'<section>{BODY}<div class="ad-slot">[-2]</div><p>[+30]</p><blockquote><p>[+15]</p></blockquote>'
    f"</section><section><h3>[-3]</h3>{_CARD * 4}</section></main>{FOOTER}",
    # A documentation page.
    f'<div role="navigation"><ul>{LINKS * 4}</ul></div><div role="main"><section><h1>[+3]</h1>'
    "<p>[+40]</p><section><h2>[+2]</h2><p>[+30]</p><pre>[+12]</pre></section><section><h2>[+3]</h2>"
    f"<p>[+20]</p><table>{_ROW * 3}</table></section></section></div>{FOOTER}",
    # A table-based layout.
    f"<table><tr><td colspan=2><b>[-4]</b></td></tr><tr><td><ul>{LINKS}</ul></td>"
    "<td><b>[+6]</b><br>[+80]<br><br>[+55]<br><br>[+70]</td></tr>"
    "<tr><td colspan=2><small>[-12]</small></td></tr>",
    # Generated class names.
    f'<div class="x1"><div class="x2"><ul>{LINKS}</ul></div><div class="x3"><div class="x4">'
    f'<h1>[+9]</h1><div class="x5">{BODY}<p>[+6]</p></div></div><div class="x6">{_CARD * 5}</div>'
    '</div><div class="x7"><div>[-14]</div></div></div>',
    # A recipe.
    f'{NAV}<ol class="breadcrumb">{LINKS}</ol><article><h1>[+4]</h1><p>[+30]</p><h2>[+2]</h2><ul>'
    f'{"<li>[+4]</li>" * 6}</ul><h2>[+2]</h2><ol>{"<li>[+18]</li>" * 4}</ol></article>'
    f'<div class="newsletter"><h2>[-5]</h2><p>[-20]</p></div>{FOOTER}',
    # An encyclopedia.
    f'<div id="content"><h1>[+2]</h1><div id="text"><p>[+60]</p><div id="toc"><ul>{LINKS}</ul>'
    f'</div><h2>[+2]</h2>{BODY}</div></div><div id="panel"><h3>[-2]</h3><ul>{LINKS * 2}</ul></div>'
    '<div id="bottom"><ul><li>[-12]</li><li>[-35]</li></ul></div>',
    # Individually wrapped paragraphs, followed by reader comments.
    f"<div><ul>{LINKS}</ul></div><div><h1>[+7]</h1>{'<div><p>[+55]</p></div>' * 5}</div>"
    f"<div><h3>[-2]</h3>{READER_LETTERS}</div><div>[-10]</div>",
]

_QUOTE = (
    '<div class="c9"><div><b>[-2]</b> <a href="/t">[-3]</a></div><div>[-28]</div></div>'
)
# For evaluating the decision tree only; do not use for feature engineering or labelled pages.
HELD_OUT_LAYOUTS = [
    # A press release.
    f'<div class="top"><a href="#m">[-3]</a><ul>{LINKS * 3}</ul></div><div class="col-8"><h1>[+12]'
    f'</h1>{BODY}<p>[+15]</p></div><div class="col-4"><h4>[-2]</h4><p>[-12]</p><p>[-4]</p></div>'
    '<div class="bottom"><p>[-20]</p></div>',
    # A hosted blog.
    f'<div class="widget Header"><h1><a href="/">[-3]</a></h1></div><div class="widget Blog"><div '
    'class="post"><h3>[+6]</h3><div class="post-body">[+90]<br><br>[+40]<br><br>[+65]</div></div>'
    f'<div class="comments"><h4>[-2]</h4>{_QUOTE * 2}</div></div><div class="widget">{LINKS}</div>',
    # A magazine with images.
    f"{NAV}<article><header><h1>[+7]</h1><p>[+22]</p></header><p>[+120]</p><figure><img src=a>"
    "<figcaption>[+10]</figcaption></figure><p>[+90]</p><aside><p>[-18]</p></aside><p>[+140]</p>"
    f'</article><div class="more"><h2>[-2]</h2>{_CARD * 6}</div>{FOOTER}',
    # A short news item below a long consent banner.
    f'<div class="cmp"><p>[-110]</p><p>[-40]</p></div><header>{NAV}</header><div class="story">'
    f"<h1>[+9]</h1><p>[+28]</p><p>[+22]</p></div>{FOOTER}",
    # An FAQ page.
    f"{NAV}<main><h1>[+3]</h1><dl>{'<dt>[+8]</dt><dd>[+35]</dd>' * 4}</dl><form><p>[-6]</p></form>"
    f"</main>{FOOTER}",
    # An academic paper.
    f'<div><ul>{LINKS}</ul></div><div class="paper"><h1>[+10]</h1><div><h2>[+1]</h2><p>[+150]</p>'
    f"</div>{'<div><h2>[+2]</h2><p>[+120]</p><p>[+100]</p></div>' * 3}</div><div>[-15]</div>",
    # A poem.
    f"{NAV}<article><h1>[+3]</h1>{'<p>[+6]<br>[+6]<br>[+6]<br>[+6]</p>' * 3}</article>"
    f"<div><h3>[-2]</h3>{_QUOTE * 5}</div>{FOOTER}",
    # A hand-written page without containers.
    f'<a href="/">[-1]</a><hr><h1>[+5]</h1>{BODY}<h2>[+3]</h2><ul><li>[+12]<li>[+9]</ul><hr>'
    "<address>[-7]</address>",
]


def render_pages(layouts: Iterable[str], seed: int = 1) -> list[tuple[str, str]]:
    """Render each layout as an (HTML, expected main text) pair."""
    random, pages = Random(seed), []
    for layout in layouts:
        html, main_lines = "", []
        for markup, sign, n_words in re.findall(
            r"(.*?)(?:\[([+-])(\d+)]|$)", layout, re.DOTALL
        ):
            text = make_prose(
                random, round(int(n_words or 0) * random.uniform(0.7, 1.3))
            )
            html += markup + text
            main_lines += [text] * (sign == "+")
        pages.append((html, "\n".join(main_lines)))
    return pages
