"""Small web pages, written for training, in which the main text is marked.

``data-main="yes"`` marks an element and all in it as main text, ``data-main="no"`` an
element inside that is not.  The pages show common layouts and class names.
"""

_LINE = "It was late when they came to the village, and the road was dark."
_LONG = " ".join([_LINE, "Nobody had told them that the inn was closed for winter.", "They knocked at three doors before one was opened."])
_LINKS = "<ul><li><a href='/a'>News</a></li><li><a href='/b'>Sport</a></li><li><a href='/c'>Money, and more</a></li></ul>"
_LINKED = "<li><a href='/1'>Ten towns to see before they are gone</a></li><li><a href='/2'>What the sea left behind</a></li>"
_CITED = "<ul><li><a href='/m'>A map of the valley in winter</a></li><li><a href='/n'>Notes from the second night</a></li></ul>"
_FORM = "<form><label>Your address</label><input name='mail'><button>Send me the letter</button></form>"

LABELLED_PAGES = (
    # Semantic elements.
    f"""<html><head><title>t</title></head><body><nav>{_LINKS}</nav><div class="ad">{_LINE}</div>
    <article data-main="yes"><h1>The closed inn</h1><p>{_LONG}</p><p>End.</p><p>{_LINE}</p></article>
    <footer>&copy; inn.example {_LINE}</footer></body></html>""",
    f"""<body><header><h1>The Daily Page</h1><p>{_LINE}</p></header><nav class="menu">{_LINKS}</nav>
    <main data-main="yes"><h1>A road</h1><h2>By night</h2><p>{_LONG}</p><blockquote>{_LINE}</blockquote><ul><li>Bread</li>
    <li>Salt and a lamp</li></ul><p>So.</p></main><aside class="sidebar"><h3>Most read</h3><ul>{_LINKED}</ul><p>{_LONG}</p></aside>
    <footer class="footer"><p>{_LINE}</p>{_LINKS}</footer></body>""",
    f"""<body><header class="site-header">{_LINKS}</header><main data-main="yes"><article><h1>Winter</h1><p>{_LONG}</p>
    <aside class="related" data-main="no"><h4>Related</h4>{_LINKED}</aside><p>{_LINE}</p><table><tr><th>Inn</th><td>Closed</td></tr>
    <tr><td>Mill</td><td>Open</td></tr></table><form class="newsletter" data-main="no"><p>{_LINE}</p><button>Sign up</button></form>
    <p>{_LONG}</p></article></main><section id="comments" class="comments"><h3>3 comments</h3><div class="comment"><p>{_LONG}</p></div>
    <div class="comment"><p>I was there too.</p></div></section></body>""",
    f"""<body><div class="cookie-notice" role="dialog"><p>We use cookies. {_LINE}</p><button>Accept</button></div><nav>{_LINKS}</nav>
    <article class="post" data-main="yes"><header data-main="no"><p>By A. Writer, 3 May</p></header><p>{_LONG}</p><pre>one two three</pre>
    <p>{_LINE}</p><footer data-main="no"><p>Filed under travel</p></footer></article>
    <div class="advert banner"><p>{_LONG}</p></div><footer>{_LINE}</footer></body>""",
    f"""<body><nav>{_LINKS}</nav><div class="ad">{_LINE}</div><article data-main="yes"><h1>Gone.</h1><p>Gone.</p></article>
    <footer>&copy; inn.example</footer></body>""",
    f"""<body><nav>{_LINKS}</nav><article data-main="yes"><h1>{_LINE}</h1><p>{_LINE}</p></article><footer>{_LINE}</footer></body>""",
    f"""<body><nav>{_LINKS}</nav><div class="ad">{_LONG}</div><main data-main="yes"><p>Only a word.</p></main><footer>{_LONG}</footer></body>""",
    # Links that belong to the text.
    f"""<body><nav>{_LINKS}</nav><article data-main="yes"><h1><a href="/inn">The closed inn</a></h1><p>{_LONG}</p>{_CITED}<p>{_LINE}</p>
    <p><a href="/r">The landlord's own account of that night</a></p><aside data-main="no"><ul>{_LINKED}</ul></aside></article><footer>{_LINKS}</footer></body>""",
    f"""<body><header><nav>{_LINKS}</nav></header><main data-main="yes"><article><h2><a href="/inn">Three doors</a></h2><p>{_LINE}</p>
    <p><a href="/r">Read on</a></p>{_CITED}<div class="related" data-main="no"><ul>{_LINKED}</ul></div></article></main><aside>{_CITED}</aside></body>""",
    f"""<body><div class="menu">{_LINKS}</div><div class="content post" data-main="yes"><h1><a href="/inn">A road by night</a></h1><p>{_LONG}</p>
    <p><a href="/m">A map of the valley</a></p><p>{_LONG}</p>{_CITED}</div><div class="sidebar">{_CITED}</div><div class="footer">{_LINKS}</div></body>""",
    # Plain elements with telling names.
    f"""<body><div id="header"><div class="logo">Inn News</div></div><div id="menu">{_LINKS}</div><div id="content" class="content" data-main="yes">
    <h1>Three doors</h1><p>{_LONG}</p><div class="ad" data-main="no"><p>{_LINE}</p></div><p>{_LINE}</p><p>Yes.</p></div>
    <div id="sidebar"><h3>Archive</h3>{_LINKS}<p>{_LINE}</p></div><div id="footer"><p>{_LINE}</p></div></body>""",
    f"""<body><div class="wrapper"><div class="navbar nav">{_LINKS}</div><div class="entry-content" data-main="yes"><h2>A lamp</h2><p>{_LONG}</p>
    <figure><figcaption>The mill in May</figcaption></figure><p>{_LINE}</p></div><div class="share social"><p>Share this page</p></div>
    <div id="disqus_thread" class="comments-area"><ol class="comment-list"><li class="comment"><p>{_LONG}</p><p>{_LINE}</p></li></ol></div>
    <div class="widget"><p>{_LINE}</p></div></div><div class="notice alert"><p>{_LINE}</p></div></body>""",
    f"""<body><div class="container"><div class="topbar menu">{_LINKS}</div><div class="breadcrumbs breadcrumb"><a href="/">Home</a> / Travel</div>
    <div class="article-body text story" data-main="yes"><p>{_LONG}</p><h3>Later</h3><p>{_LINE}</p><p>No.</p><p>{_LONG}</p></div>
    <div class="promo sponsored ads"><p>{_LINE}</p></div><div class="related"><ul>{_LINKED}</ul></div><div class="popup modal">{_FORM}<p>{_LINE}</p></div>
    <div class="copyright"><p>{_LINE}</p></div></div></body>""",
    f"""<body><div class="menu">{_LINKS}</div><div id="main" class="page-text" data-main="yes"><p>{_LINE}</p><p>{_LINE}</p></div>
    <div class="comments"><p>{_LINE}</p></div></body>""",
    f"""<body><article class="story" data-main="yes"><p>{_LONG}</p><div class="comments" data-main="no"><p>{_LONG}</p></div></article>
    <div id="comments"><h3>Comments</h3><p>{_LONG}</p><p>{_LINE}</p></div><div class="sidebar"><p>{_LONG}</p></div></body>""",
    f"""<body><div class="cookie"><p>{_LINE}</p></div><div class="post content" data-main="yes"><p>{_LONG}</p><div class="ad" data-main="no">{_LINE}</div></div>
    <div class="replies responses"><p>{_LONG}</p></div><div class="notice"><p>{_LONG}</p></div><div class="footer"><p>{_LINE}</p></div></body>""",
    f"""<body><div><div><nav>{_LINKS}</nav></div></div><article data-main="yes"><div><div><div><div><p>{_LINE}</p></div></div></div></div></article>
    <div><div><footer>{_LINE}</footer></div></div></body>""",
    f"""<body><div><div class="menu">{_LINKS}</div></div><main data-main="yes"><div><section><div><h2>Snow</h2><p>{_LINE}</p></div></section></div>
    <div><div><div><p>{_LONG}</p></div></div></div></main><div><div class="widget"><div><p>{_LINE}</p></div></div></div></body>""",
    # No names at all: only tags and text tell.
    f"""<body><div>{_LINKS}</div><div data-main="yes"><p>{_LONG}</p><p>{_LINE}</p><p>{_LONG}</p></div><div>{_FORM}</div><div>{_LINKS}</div></body>""",
    f"""<body><div>{_LINKS}</div><div data-main="yes"><h1>The mill</h1><p>{_LONG}</p><p>{_LONG}</p></div><div>{_LINKED}</div></body>""",
    f"""<body data-main="yes"><p>{_LONG}</p><p>{_LINE}</p></body>""",
    f"""<html><body data-main="yes">{_LONG}</body></html>""",
    f"""<body><div data-main="yes">{_LONG}<div>{_LONG}</div></div><footer>{_LINE}</footer></body>""",
)
