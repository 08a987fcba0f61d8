"""Hand-written page layouts held out from the extractor's training data. All text is synthetic."""

TITLE = "Harbour reopens after the storm"
PARAGRAPHS = [
    "The harbour reopened on Monday after three weeks of repairs to the outer wall, which the storm had breached in "
    "two places and left unsafe for the larger boats.",
    "Fishing crews were the first to return.",
    "The council expects the ferry to follow by the end of the month, once the landing stage has passed its inspection "
    "and the channel has been dredged to its former depth.",
    "Until then, a bus connects the two towns every hour, and season tickets for the ferry remain valid on it.",
]
READER_COMMENT = (
    "I have lived here for forty years and never saw the water come that high, so well done to everyone. "
    * 3
)
NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "Local news", "Sport", "Weather")
)
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
FIRST_HALF = BODY.split("return.</p>")[0] + "return.</p>"
SECOND_HALF = BODY.split("return.</p>")[1]
COOKIE_NOTICE = "We store small files on your device to remember your choices and to count visits to this site."
ABOUT = "The Coast Courier has been written and printed in the old net loft by a small team since the railway came."

LAYOUTS = {
    "semantic": f"""<header><h1>Coast Courier</h1><nav><ul>{NAV_LINKS}</ul></nav></header>
        <main><article><h1>{TITLE}</h1>{BODY}</article>
        <section id="comments"><h2>3 comments</h2>{f"<article><b>Sam</b><p>{READER_COMMENT}</p></article>" * 3}</section></main>
        <aside><p>{ABOUT}</p></aside><footer><p>&copy; Coast Courier</p></footer>""",
    "named boxes": f"""<div id="top"><ul class="menu">{NAV_LINKS}</ul></div><div class="cookie-bar">{COOKIE_NOTICE}</div>
        <div id="wrap"><div class="post-body"><h1>{TITLE}</h1>{BODY}</div>
        <div class="sidebar"><h3>About</h3><p>{ABOUT}</p><p>{ABOUT}</p></div></div><div id="foot">{ABOUT}</div>""",
    "meaningless names": f"""<div class="c1"><ul>{NAV_LINKS}</ul></div><div class="c2">{COOKIE_NOTICE}<button>Agree</button></div>
        <div class="c3"><div class="c4"><h1>{TITLE}</h1>{BODY}</div><div class="c5"><h3>More</h3><ul>{NAV_LINKS}</ul></div>
        </div><div class="c6">{f'<div class="c7"><div>Sam</div><p>{READER_COMMENT}</p></div>' * 4}</div>
        <div class="c8">&copy; Coast Courier <a href="/t">Terms</a></div>""",
    "layout table": f"""<table><tr><td colspan=2><a href="/">Coast Courier</a><tr><td><ul>{NAV_LINKS}</ul>
        <td><h1>{TITLE}</h1>{"<br><br>".join(PARAGRAPHS)}<tr><td colspan=2>&copy; Coast Courier</table>""",
    "boilerplate inside": f"""<nav><ul>{NAV_LINKS}</ul></nav><article><header><h1>{TITLE}</h1></header>{FIRST_HALF}
        <div class="ad-slot"><p>{ABOUT}</p></div><aside><p>{COOKIE_NOTICE}</p></aside>{SECOND_HALF}
        <form><p>Get the news by mail every morning.</p><input name=mail><button>Send</button></form>
        <div class="share"><a href="/m">Mail</a> <a href="/p">Print</a></div>
        <div class="comments"><div class="comment"><p>{READER_COMMENT}</p></div></div></article>""",
    "misleading wrappers": f"""<form id="page"><div class="has-sidebar"><div class="menu"><ul>{NAV_LINKS}</ul></div>
        <div class="story"><h1>{TITLE}</h1>{BODY}</div><div class="rail"><p>{ABOUT}</p></div></div></form>""",
    "split body": f"""<div><ul>{NAV_LINKS}</ul></div><div><h1>{TITLE}</h1><div>{FIRST_HALF}</div>
        <div class="promo"><a href="/buy">{ABOUT}</a></div><div>{SECOND_HALF}</div></div>
        <div><a href="/t">Terms</a> | <a href="/c">Contact</a></div>""",
    "boxes as paragraphs": f"""<div role="navigation"><ul>{NAV_LINKS}</ul></div><div role="main"><h1>{TITLE}</h1>
        {"".join(f"<div>{paragraph}</div>" for paragraph in PARAGRAPHS)}</div><div role="contentinfo">{ABOUT}</div>""",
    "no container": f"""<nav><ul>{NAV_LINKS}</ul></nav><div class="notice">{COOKIE_NOTICE}</div><h1>{TITLE}</h1>{BODY}
        <footer>{ABOUT}</footer>""",
    "nothing else": f"<h1>{TITLE}</h1>{BODY}",
    "long thread": f"""<div id="content"><h1>{TITLE}</h1>{BODY}</div><div id="discussion">
        {f'<div class="post"><a href="/u">Sam</a><div class="text"><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></div></div>' * 40}
        </div>""",
    "ambiguous name": f"""<ul>{NAV_LINKS}</ul><article class="post has-comments tag-social"><h2>{TITLE}</h2>{BODY}</article>
        <div class="comments"><p>{READER_COMMENT}</p></div>""",
}
