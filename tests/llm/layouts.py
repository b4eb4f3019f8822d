"""Synthetic page layouts with little or no semantic markup to identify the article."""

from html import escape

_NOTICE = "<p>We use small files to give you the best of our site, and by staying on it you agree to all of them.</p>"
_ABOUT = (
    "<p>"
    + "This is the site of a few friends who have been writing about all that they like for years. "
    * 3
)
_OPINION = (
    "I have read all of this twice, and I do not think that it is as simple as you make it out to be. "
    * 3
)
_MENU = '<div><a href="/">Home</a> | <a href="/news">News</a> | <a href="/shop">Shop</a></div>'
_POSTS = "".join(
    f'<div class="k4"><div>reader{number}, 3 May</div><p>{_OPINION}</p></div>'
    for number in range(3)
)
_TOP = f'<div class="k1">{_NOTICE}</div>{_MENU}'
_BOTTOM = f'<div class="k8"><h3>About us</h3>{_ABOUT}</div><div class="k9">All of this is by its writers.</div>'

LAYOUTS = {
    "plain boxes": f'{_TOP}<div class="k2"><h1>{{headline}}</h1>{{body}}</div><div>{_POSTS}</div>{_BOTTOM}',
    "table": f"<table><tr><td>{_MENU}{_ABOUT}<td><h2>{{headline}}</h2>{{body}}<tr><td>{_NOTICE}</table>",
    "line breaks": f'{_TOP}<div class="k2"><h1>{{headline}}</h1>{{lines}}</div>{_BOTTOM}',
    "site name on top": f"<div><h1>Site</h1>{_NOTICE}</div>{_MENU}<div><h2>{{headline}}</h2>{{body}}</div>{_BOTTOM}",
    "thread inside": f"{_TOP}<div><h1>{{headline}}</h1><div>{{body}}</div><div><h3>Your say</h3>{_POSTS}</div></div>",
    "comments heading": f"{_TOP}<main><h1>{{headline}}</h1>{{body}}<h2>1 Comment</h2><p>{_OPINION}</main>{_BOTTOM}",
    "other articles": f"<article><h1>{{headline}}</h1>{{body}}</article><article><h2>Next</h2>{_ABOUT}</article>",
    "form around it all": f'<form>{_TOP}<div class="k2"><h1>{{headline}}</h1>{{body}}</div>{_BOTTOM}</form>',
    "own header": f'{_TOP}<div class="k2"><header><h1>{{headline}}</h1><p>3 May</header>{{body}}</div>{_BOTTOM}',
}


def render_page(layout, headline, paragraphs):
    """Render an article as HTML using one of the ``LAYOUTS``."""
    headline, paragraphs = escape(headline), list(map(escape, paragraphs))
    parts = {
        "body": "".join(f"<p>{text}</p>" for text in paragraphs),
        "lines": "<br><br>".join(paragraphs),
    }
    body = LAYOUTS[layout].format(headline=headline, **parts)
    return f"<html><head><title>{headline} | Daily</title></head><body>{body}"
