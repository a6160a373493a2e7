"""Small labelled pages, written to train the main-text model.

``data-main="1"`` marks an element, with all that it holds, as main text and
``data-main="0"`` takes a part of it out again; a page without marks is main text
as a whole.  Words stand for running text of their number: ``{40}`` becomes forty words.
"""

LABELLED_PAGES = (
    """<body><nav><ul><li><a>{1}</a></li><li><a>{1}</a></li><li><a>{2}</a></li></ul></nav><div class="ad">{6}</div>
    <article data-main="1"><h1>{9}</h1><p>{60}</p><p>{40}</p><p>{5}</p></article><footer>{8}</footer></body>""",
    """<body><header class="site-header"><h1><a>{2}</a></h1><p class="tagline">{5}</p><nav class="menu"><a>{1}</a> <a>{1}</a></nav></header>
    <div class="cookie notice banner" role="alert"><p>{20}</p><button>{1}</button></div>
    <main data-main="1"><h2>{7}</h2><div><p>{50}</p><blockquote>{25}</blockquote><ul><li>{9}</li><li>{12}</li></ul><p>{30}</p></div></main>
    <aside class="sidebar"><h3>{2}</h3><ul><li><a>{6}</a></li><li><a>{7}</a></li></ul><p>{15}</p></aside>
    <footer id="footer"><p>{12}</p><ul><li><a>{2}</a></li></ul></footer></body>""",
    """<body><div id="header"><div class="logo"><a>{2}</a></div><form class="search"><label>{1}</label><input><button>{1}</button></form></div>
    <div id="wrapper"><div id="content" data-main="1"><div class="post entry"><h1 class="title">{8}</h1><div class="post-body text"><p>{70}</p><h2>{4}</h2><p>{45}</p>
    <table><tr><th>{1}</th><td>{3}</td></tr></table><pre>{20}</pre><p>{10}</p></div></div>
    <div class="comments" data-main="0" id="comments"><h3>{2}</h3><div class="comment"><p>{25}</p></div><div class="comment reply"><p>{14}</p></div>
    <form><p>{6}</p><textarea></textarea></form></div></div>
    <div id="sidebar" class="widget"><h4>{2}</h4><p>{18}</p><ul><li><a>{5}</a></li></ul></div></div><div id="footer" class="copyright"><p>{14}</p></div></body>""",
    """<body><div class="topbar nav"><ul class="menu"><li><a>{1}</a></li><li><a>{2}</a></li></ul></div><div class="promo advert sponsored"><p>{16}</p><a>{3}</a></div>
    <section class="story article" data-main="1"><h1>{10}</h1><section><p>{80}</p><figure><figcaption>{8}</figcaption></figure><p>{35}</p></section>
    <div class="related share social" data-main="0"><h3>{2}</h3><ul><li><a>{8}</a></li><li><a>{7}</a></li></ul></div><p>{40}</p>
    <aside class="ad" data-main="0"><p>{12}</p></aside><p>{6}</p></section>
    <section class="newsletter subscribe signup"><form><p>{12}</p><input></form></section><section id="comments" class="discussion responses"><p>{22}</p><p>{9}</p></section>
    <div class="footer-links breadcrumbs"><a>{1}</a> <a>{1}</a></div></body>""",
    """<body><div role="navigation"><a>{1}</a> <a>{1}</a> <a>{1}</a></div><div class="notice warning"><p>{18}</p></div><div class="popup modal consent"><p>{22}</p></div>
    <div class="main body" role="main" data-main="1"><h1>{6}</h1><div>{90}</div><div>{40}</div><dl><dt>{2}</dt><dd>{12}</dd></dl><ol><li>{10}</li><li>{8}</li></ol></div>
    <div role="complementary"><p>{14}</p></div><div role="contentinfo"><p>{10}</p></div></body>""",
    """<body data-main="1"><h1>{5}</h1><p>{60}</p><p>{30}</p><p>{45}</p><form data-main="0"><p>{5}</p></form></body>""",
    """<body><header><p>{4}</p></header><div class="notice"><p>{12}</p></div><div class="menu"><p><a>{2}</a></p></div>
    <article data-main="1"><header><h1>{7}</h1></header><p>{3}</p><p>{50}</p><footer data-main="0"><p>{9}</p></footer>
    <section class="comments" data-main="0"><article class="comment"><p>{30}</p></article><article class="comment"><p>{8}</p></article></section></article>
    <div class="sidebar"><p>{12}</p></div><footer><div><p>{20}</p></div></footer></body>""",
    """<body><div class="header top"><p>{3}</p></div><div class="cookie banner">{8} <a>{1}</a></div><div class="layout"><div class="left sidebar"><ul><li><a>{1}</a></li></ul><p>{9}</p></div>
    <div class="content" data-main="1"><h1>{4}</h1><p>{30}</p><p>{8}</p><div class="newsletter" data-main="0"><form>{4}</form></div><ul><li>{3}</li><li>{2}</li></ul></div>
    <div class="user comments"><h3>{2}</h3><p>{15}</p></div></div><div class="site footer">{4}</div></body>""",
    """<body><div class="page container"><div class="header"><p>{4}</p></div><div class="entry content" data-main="1"><h2>{5}</h2><p>{20}</p><p>{35}</p><p>{12}</p><h3>{3}</h3><p>{25}</p></div>
    <div class="comment list"><p>{12}</p><p>{20}</p></div></div><div class="footer"><p>{6}</p></div></body>""",
    """<body><div class="wrap"><div class="article body content" data-main="1"><p>{40}</p><p>{15}</p><p>{22}</p><p>{9}</p></div><div class="ads"><p>{9}</p></div></div></body>""",
    # pages without named parts
    """<body data-main="1"><p>{60}</p><p>{55}</p></body>""",
    """<body data-main="1"><h1>{5}</h1><p>{40}</p><p>{15}</p><p>{60}</p></body>""",
    """<body data-main="1"><h2>{5}</h2><div>{70}</div><div>{40}</div></body>""",
    """<body><div data-main="1"><div><p>{60}</p><p>{60}</p></div></div></body>""",
    """<body><div data-main="1"><h1>{6}</h1><div><p>{30}</p><p>{50}</p><p>{20}</p></div></div></body>""",
    """<body><nav><a>{1}</a> <a>{1}</a></nav><div data-main="1"><p>{60}</p><p>{50}</p></div><footer>{9}</footer></body>""",
    """<body><div><a>{1}</a> <a>{1}</a> <a>{2}</a></div><div data-main="1"><h1>{7}</h1><p>{45}</p><p>{35}</p></div><div><a>{1}</a> <a>{2}</a></div></body>""",
    """<body><table><tr><td><a>{1}</a> <a>{1}</a></td></tr><tr data-main="1"><td><p>{60}</p><p>{50}</p></td></tr></table></body>""",
    """<body><table><tr><td><a>{1}</a><br><a>{1}</a></td><td data-main="1">{80}</td></tr></table></body>""",
    """<p data-main="1">{60}</p><p data-main="1">{40}</p>""",
    """<div><a>{1}</a> <a>{1}</a></div><h1 data-main="1">{6}</h1><p data-main="1">{60}</p><p data-main="1">{12}</p><div class="comments"><p>{40}</p></div>""",
    """<body data-main="1"><h1>{4}</h1><p>{70}</p><div class="comments" data-main="0"><p>{40}</p><p>{12}</p></div></body>""",
    """{60}""",
    """{90}""",
    """{40}""",
    """{30}<p>{60}</p>""",
    # long texts of others
    """<body data-main="1"><h1>{5}</h1><p>{50}</p><div class="comments" data-main="0"><div class="comment"><p>{40}</p><p>{30}</p></div><div class="comment"><p>{50}</p></div>
    <div class="comment"><p>{35}</p><p>{60}</p></div></div></body>""",
    """<body><div class="notice"><p>{40}</p><p>{30}</p></div><div class="ad"><p>{45}</p></div><div data-main="1"><p>{60}</p><p>{40}</p></div><div class="sidebar"><p>{40}</p><p>{35}</p></div>
    <div class="comments"><p>{40}</p><p>{45}</p><p>{30}</p></div><footer><p>{40}</p><p>{30}</p></footer></body>""",
)
