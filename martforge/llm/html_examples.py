"""Example pages, made up to show how main text and other content look.

Blocks of main text begin with the sign ``MAIN``.
"""

MAIN = "¶"

PAGES = [
    """<html><head><title>Harbour opens</title></head><body><header><a href="/">Daily Post</a></header>
    <nav><ul><li><a href="/news">News</a><li><a href="/sport">Sport</a><li><a href="/arts">Arts</a></ul></nav>
    <article><h1>¶Harbour opens after repairs</h1><p>¶The harbour opened again on Monday after two months of repairs to
    the northern quay, which a storm had damaged in March.</p><p>¶Ships may enter by day only.</p><p>¶The
    <a href="/works">works department</a> expects to finish the lights by June.</p></article>
    <aside><h2>Most read</h2><ul><li><a href="/1">Bakers want longer hours</a><li><a href="/2">Rain until Friday</a></ul>
    </aside><footer>&copy; Daily Post. All rights reserved.</footer></body></html>""",
    """<body><div id="cookie-notice"><p>We use cookies to give you the best experience on our pages. By going on you agree
    to their use and to our policy.</p><button>Accept</button></div><div class="menu"><a href="a">Home</a>
    <a href="b">Recipes</a></div><div class="post"><h2>¶Plain bread</h2><p>¶Mix flour, water, salt and yeast in a bowl.
    <p>¶Wait.<p>¶Knead the dough for ten minutes, shape it, and let it rest in a warm place until it has doubled.</div>
    <div class="comments"><h3>3 comments</h3><p>I made this yesterday with rye flour and it turned out very well, thank you
    for the recipe!</p><p>Mine did not rise at all.</p></div><div class="footer">Contact us at any time</div></body>""",
    """<body><table><tr><td><a href="1">Start</a></td><td><a href="2">Archive</a></td><td><a href="3">Links</a></td></tr>
    </table><p>¶In the autumn of that year my grandfather bought a boat, although he had never been at sea and was afraid
    of water.</p><p>¶He called it Patience.</p><p>¶For three summers the boat lay in the yard, and every evening he sat in
    it and read the newspaper from the first page to the last.</p><p><a href="4">Next story</a> <a href="5">Back</a></p>
    <p>Last changed 1999</p></body>""",
    """<main><div class="ad">Buy two pairs of shoes and get one free.</div><h1>¶Minutes of the meeting</h1><ul><li>¶The
    minutes of the last meeting were approved.<li>¶The treasurer reported a small surplus for the year.<li>¶Next meeting in
    May.</ul><form action="/signup"><p>Sign up for our newsletter and never miss a meeting again.</p><input name="mail">
    </form><div class="sponsored"><p>This page is made possible by the friends of the town library and its partners.</p>
    </div></main><footer><p>Imprint</p><p>The association is registered at the district court under number 12.</p></footer>""",
    """<div class="header"><p>The Observer of the Hills</p></div><div class="sidebar"><p>About me: I live in the hills and write
    about birds, stones and the weather, mostly in winter.</p></div><div class="content"><header><h1>¶Cranes</h1></header>
    <p>¶This morning some two hundred cranes passed over the valley, flying south in three long lines.</p>
    <blockquote>¶Who has heard them once will always look up.</blockquote><p>¶More tomorrow.</p>
    <div class="share"><a href="s">Share</a> <a href="t">Send</a></div><section id="respond"><p>Leave a reply below, your
    address will not be shown to anyone.</p></section></div>""",
    """<body><nav class="breadcrumb"><a href="/">Home</a> / <a href="/d">Docs</a></nav><article><h1>¶Install</h1><p>¶Download
    the package and unpack it.</p><pre>¶tar xf package.tar</pre><h2>¶Settings</h2><table><tr><th>¶Name<th>¶Meaning<tr>
    <td>¶port<td>¶Where the service listens</table><p>¶See <a href="/a">the guide</a>, <a href="/b">the manual</a> and
    <a href="/c">the list of settings</a>.</p><aside class="related"><p>Related: how to remove the package and all its files
    from your computer again.</p></aside></article><div class="footer-links"><a href="/terms">Terms</a></div></body>""",
    """<body><p><a href="/">Index</a></p><p><a href="/a">Authors</a> <a href="/t">Titles</a> <a href="/y">Years</a></p>
    <h1>¶On the use of ropes</h1><p>¶A rope is only as good as the knot that ends it, and few people learn more than two knots
    in their lives.</p><p>¶The first knot everybody should know is the bowline, which holds well and still opens easily.</p>
    <p>¶The second is the clove hitch.</p><h2>Other texts</h2><ul><li><a href="/k">On the use of knives</a></li>
    <li><a href="/l">On the use of ladders</a></li><li><a href="/m">On the use of maps</a></li></ul></body>""",
    """<div role="dialog" class="modal"><p>Please log in to go on reading this page and many others.</p></div>
    <article class="story"><p>¶Snow fell.</p><p>¶By noon the road to the pass was closed and the two buses had turned back to
    the village.</p><p class="promo">Subscribe now and read four weeks for the price of one.</p><p>¶Nobody was hurt.</p>
    <div class="tags"><a href="/snow">snow</a> <a href="/road">road</a></div></article>
    <div id="disqus"><p>First! Great article, I was on one of those buses and the driver was wonderful.</p></div>""",
    """<form id="aspnetForm"><div class="menu"><a href="/">Start</a> <a href="/o">Offices</a></div><article><h1>¶Opening hours</h1>
    <p>¶The town hall is open from Monday to Thursday, and on Fridays until noon.</p><p>¶Please bring your papers.</p></article>
    <div class="footer"><p>The town is not liable for the content of other pages.</p></div></form>""",
    """<div class="layout has-sidebar"><main><h1>¶Old bridges</h1><p>¶Of the nine bridges in the valley, four were built before the
    road was, and carried only people and goats.</p></main><aside><p>Walks through the valley start every Sunday at the old mill,
    in any weather.</p></aside></div>""",
    """<body class="has-sidebar"><div class="top"><a href="/">Rivers</a> <a href="/m">Maps</a></div><div id="privacy-law">
    <h1>¶Who owns a river bank</h1><p>¶A river bank belongs to the land behind it, up to the line that the water reaches in an
    ordinary year.</p><p>¶Floods change nothing.</p><p>¶Where the river moves, the line moves with it, slowly and without a
    deed.</p></div><div class="comments-area"><p>My neighbour moved the line by two metres with a digger last summer.</p></div>
    <div class="footer"><p>The owners of this page are not lawyers.</p></div></body>""",
    """<div class="comments-open"><div class="social-media-bar"><a href="/f">Follow</a> <a href="/s">Send</a></div><h1>¶Salt</h1>
    <p>¶Salt was carried over the pass on mules, forty at a time, from October until the snow came.</p><p>¶Each mule bore two
    sacks.</p><div class="related-posts"><a href="/p">Pepper</a></div><div class="comments"><p>My great-grandmother
    still had one of those sacks in her attic, and it smelled of the sea.</p></div></div>""",
    """<body><nav><a href="/">Start</a></nav><article><h1>¶Reading list</h1><p>¶Books on mountains that are worth a long
    evening.</p><ul><li>¶<a href="/b1">The white ridge</a></li><li>¶<a href="/b2">Nine huts</a></li><li>¶<a href="/b3">Down
    again</a></li></ul><p>¶<a href="/all">The whole list</a></p></article><footer><p>Printed on paper from local woods.</p></footer>
    </body>""",
]
