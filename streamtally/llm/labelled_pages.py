"""A small labelled table of web page blocks: invented pages in which ``data-main`` marks the main text."""

PAGES = (
    """<html><head><title>Harbour news</title></head><body>
    <nav><ul><li><a href="/a">Home</a></li><li><a href="/b">Boats</a></li><li><a href="/c">Weather today</a></li></ul></nav>
    <div class="ad">Two ropes for the price of one, only this week.</div>
    <article><h1 data-main>Old crane moves to the museum</h1>
    <p data-main>The crane that unloaded timber for eighty years left the quay this morning on a flat barge, watched by
    several hundred people and one very loud brass band.</p><p data-main>It will stand beside the rope shed.</p>
    <p data-main>Visits start in May, says <a href="/m">the museum</a>.</p><p data-main>Yes.</p><p data-main>See also <a href="/w">how timber was unloaded</a></p></article>
    <footer>Harbour news, printed and published on the north quay since the year of the flood.</footer></body></html>""",
    """<html><body><div id="top-menu"><a href="/">Start</a> <a href="/x">Archive</a> <a href="/y">About us</a></div>
    <div><h2 data-main>How to mend a wooden oar</h2>
    <div data-main>Clean the crack first and let the wood dry for two days in a place without direct sun. Then work glue into
    the crack with a thin blade, close it with clamps and wipe off what comes out at the sides.</div>
    <div data-main>After a day, sand the blade by hand and give it three thin coats of varnish, with a night between them. The
    oar is ready when it no longer smells.</div>
    <div data-main>Keep the oar flat over winter, away from heat, and look at the varnish again before the season starts.</div></div>
    <div><a href="/1">How to sew a sail</a></div><div><a href="/2">How to splice a rope</a></div><div><a href="/3">Ten knots</a></div>
    <div>All rights reserved</div><div><a href="/t">Terms</a> | <a href="/p">Privacy</a></div></body></html>""",
    """<html><body><header><a href="/">Valley post</a> Independent since the first spring fair in the valley</header>
    <div class="cookie-notice">We use cookies to count visits and to remember the language you chose. Is that fine with you?</div>
    <main><h1 data-main>Bakers share one oven</h1><p data-main>Three bakers of the valley now heat a single oven, in turns,
    because wood has become dear and none of them fills an oven alone.</p><blockquote data-main>We never talked before.</blockquote>
    <ul><li data-main>Rye on Monday</li><li data-main>Wheat on Thursday</li></ul>
    <aside>Subscribe to the weekly letter and get a story from the valley every Friday before breakfast.</aside>
    <form action="/s">Tell us what you think about this story, in no more than fifty words. <label>Name</label></form></main>
    <section class="comments"><h3>3 comments</h3><p>I have baked in that oven myself, and the left side always burns the crust
    unless somebody turns the loaves after ten minutes.</p><p>Lovely story!</p></section></body></html>""",
    """<html><body><table><tr><td><a href="/n1">News</a></td><td><a href="/n2">Sport</a></td><td><a href="/n3">Letters</a></td></tr></table>
    <p data-main>The ferry will not run on Sunday, since the captain's daughter marries and the whole crew has been asked to
    come, with the ship's bell and their best boots.</p>
    <p data-main>On Monday the first crossing is at six, and those who hold a ticket for Sunday can use it on any other day of
    the month.</p><p data-main>A second boat stands ready for the doctor, the midwife and the post, as the law of the lake asks.</p>
    <p>Share this page</p><p><a href="/f">Next: the new pier</a></p><p>Copyright the lake office</p></body></html>""",
    """<html><body><div class="sidebar"><h4>Most read</h4><p>What the mill owner said about the dam, and why nobody in the
    village believed a word of it until the water came.</p></div><div role="main"><p data-main>Short item.</p>
    <p data-main>The school gets a new roof before the first snow, paid by the sale of the old bell and of nine hundred jars of
    plum jam.</p></div><div class="related-links"><a href="/r">More about the school</a></div></body></html>""",
    """<html><body><nav><a href="/h">Home</a></nav><div class="banner">Spring sale</div>
    <h1 data-main>The well on the hill</h1><p data-main>Nobody drinks from the well on the hill any more, but every spring the
    children still clean it, count the frogs and write the number on the inner side of the lid.</p>
    <div class="promo">Boots for wet meadows</div><p data-main>This year there were forty-one frogs, two more than in the year
    of the long rain, and one of them sat in the bucket when it came up.</p>
    <h2 data-main>What the numbers show</h2><p data-main>Few frogs mean a dry summer, the old people say, and the lid proves them
    right in about half of all years, which is as good as the almanac.</p>
    <div class="ad">A new bucket costs less than you think</div></body></html>""",
    """<html><body><div><a href="/b">Back to the list</a></div><div data-main>The bridge at the lower mill is closed to carts until
    the carpenters have changed the two middle beams, which will take them most of the month.</div>
    <div><a href="/r">Read about the upper bridge</a></div><div data-main>Walkers may still cross, one after the other, and should not
    lean on the rail at the left side, since it has been taken off and lies in the grass.</div>
    <div class="share">Send this to a friend</div><div data-main>The miller keeps a boat ready for flour and for people with more luggage
    than they can carry over two planks.</div><header>The lower valley gazette, every second week on your table</header></body></html>""",
    """<html><body><nav><a href="/">Pond and meadow</a></nav><main><h1 data-main>Counting newts at night</h1><ul><li><a href="/c1">Equipment</a></li>
    <li><a href="/c2">When to go</a></li><li><a href="/c3">How to count</a></li><li><a href="/c4">Where to send the numbers</a></li></ul>
    <p data-main>Newts come out after dark, when it has rained and the air is warmer than the water, and sit still in the light of a lamp.</p>
    <p data-main>Walk slowly around the pond twice and write down only what you see on the second round.</p>
    <ul><li><a href="/m1">More about frogs</a></li><li><a href="/m2">More about toads</a></li><li><a href="/m3">Ponds near you</a></li></ul></main>
    <div class="replies"><p>We counted thirty last night, although the neighbour's lamp was on the whole time and the dog fell in.</p>
    <p>Ours are gone since the pike moved in.</p></div></body></html>""",
    """<html><body><article class="letter"><p data-main>Dear editor, the lamp at the corner of the long street has been dark since autumn, and I have now
    walked into the same bicycle three times.</p><p data-main>Please print this.</p><p data-main>Thanks.</p></article></body></html>""",
    """<html><body><p data-main>The library opens an hour later on Fridays, because the caretaker's bus no longer stops at the bridge.</p>
    <p data-main>Books can be left in the box beside the door at any time, but not in the letter box of the baker, as happened twice.</p></body></html>""",
    """<html><body><article><p data-main>Lost.</p><p data-main>One grey cat, answers to no name.</p></article></body></html>""",
)
