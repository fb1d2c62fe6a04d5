"""Main text of pages in many layouts, written by hand for the tests. Every main block begins with "+"; the mark is taken off before extraction."""

from __future__ import annotations

import re

import pytest

from ledgerlens.llm import html_text

HEAD = "+River reaches its highest level in forty years"
ONE = "+The river rose by two metres overnight, and the lower town had to be cleared."
TWO = "+Nobody was hurt, the fire service said on Tuesday morning."
THREE = "+Schools stay closed until the water has gone; the mayor expects that to take a week."
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/w">World</a></li><li><a href="/s">Sport</a></li></ul>'
TEXT = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"

PAGES = {
    "plain div": f"<nav>{MENU}</nav><div><h1>{HEAD}</h1>{TEXT}</div><footer>© 2024 The Paper</footer>",
    "no container": f"<nav>{MENU}</nav><h1>{HEAD}</h1>{TEXT}<footer><p>© 2024 The Paper</p></footer>",
    "foreign id": f"<nav>{MENU}</nav><div id='inhalt'><h1>{HEAD}</h1>{TEXT}</div><footer>Impressum</footer>",
    "list of facts": f"<nav>{MENU}</nav><article><h1>{HEAD}</h1><p>{ONE}</p><ul><li>+Two bridges closed</li><li>+Trains run late</li></ul><p>{TWO}</p></article>",
    "list in a plain div": f"<nav>{MENU}</nav><div><h1>{HEAD}</h1><p>{ONE}</p><ol><li>+Two bridges are closed.</li><li>+All trains run late today.</li></ol><p>{TWO}</p></div>",
    "menu without nav": f"<div>{MENU}</div><div><h1>{HEAD}</h1>{TEXT}</div><div><p>© 2024 The Paper</p></div>",
    "layout table": f"<table><tr><td>{MENU}</td><td><h1>{HEAD}</h1>{TEXT}</td></tr></table>",
    "columns": f"<div class='row'><div class='col'><h1>{HEAD}</h1>{TEXT}</div><aside><h3>Most read</h3>{MENU}</aside></div>",
    "one section each": f"<header>{MENU}</header><section><h1>{HEAD}</h1><p>{ONE}</p></section><section><h2>+What comes next</h2><p>{TWO}</p><p>{THREE}</p></section>",
    "deep nesting": f"<div><div><div>{MENU}</div><div><div><h1>{HEAD}</h1><div>{TEXT}</div></div></div></div></div>",
    "letters as ids": f"<div id=a>{MENU}</div><div id=b><h1>{HEAD}</h1>{TEXT}</div><div id=c>{MENU}</div>",
    "quotation": f"<nav>{MENU}</nav><div><h1>{HEAD}</h1><p>{ONE}</p><blockquote><p>+We have never seen so much water here.</p></blockquote><p>{TWO}</p></div>",
    "reader comments": f"<div><h1>{HEAD}</h1>{TEXT}</div><div id='comments'><h3>2 comments</h3><p>I was there, and it was frightening to see.</p><p>Stay safe, everybody in the lower town!</p></div>",
    "comment list": f"<article><h1>{HEAD}</h1>{TEXT}</article><ol class='comments'><li class='comment'><p>I was there, and it was frightening to see.</p></li></ol>",
    "cookie notice first": f"<div class='cookie-notice'><p>We use cookies to make this site better for you.</p></div><div><h1>{HEAD}</h1>{TEXT}</div>",
    "advert in the middle": f"<div><h1>{HEAD}</h1><p>{ONE}</p><div class='ad'><p>Buy new boots today, only while they last!</p></div><p>{TWO}</p><p>{THREE}</p></div>",
    "sidebar of prose": f"<div><h1>{HEAD}</h1>{TEXT}</div><div class='sidebar'><p>Our paper has been printed in this town since 1901.</p></div>",
    "form": f"<div><h1>{HEAD}</h1>{TEXT}</div><form><p>Write to us and we will answer soon.</p><input><button>Send</button></form>",
    "links within prose": f"<nav>{MENU}</nav><div><h1>{HEAD}</h1><p>+The river rose by <a href='/m'>two metres</a> overnight, and the town was cleared.</p><p>{TWO}</p></div>",
    "subheadings": f"<nav>{MENU}</nav><div><h1>{HEAD}</h1><p>{ONE}</p><h2>+Help for the town</h2><p>{TWO}</p><h2>+Schools</h2><p>{THREE}</p></div>",
    "unclosed paragraphs": f"<nav>{MENU}</nav><div><h1>{HEAD}</h1><p>{ONE}<p>{TWO}<p>{THREE}</div><footer>Contact",
    "data table": f"<nav>{MENU}</nav><article><h1>{HEAD}</h1><p>{ONE}</p><table><tr><th>+Day</th><th>+Level</th></tr><tr><td>+Monday</td><td>+4.1 m</td></tr></table><p>{TWO}</p></article>",
    "caption": f"<nav>{MENU}</nav><article><h1>{HEAD}</h1><figure><img src=a><figcaption>+The old bridge on Monday</figcaption></figure><p>{ONE}</p><p>{TWO}</p></article>",
    "article header": f"<header>{MENU}</header><article><header><h1>{HEAD}</h1></header>{TEXT}</article><footer>{MENU}</footer>",
    "related links": f"<div><h1>{HEAD}</h1>{TEXT}</div><div><h3><a href='/1'>Last year's flood</a></h3><h3><a href='/2'>How dams work</a></h3></div>",
    "paragraphs as divs": f"<nav>{MENU}</nav><div><h1>{HEAD}</h1><div>{ONE}</div><div>{TWO}</div><div>{THREE}</div></div>",
    "spanish": f"<nav>{MENU}</nav><div id='cuerpo'><h1>+El río alcanza su nivel más alto</h1><p>+El río subió dos metros durante la noche y se evacuó el barrio bajo.</p>"
               "<p>+No hubo heridos, dijeron los bomberos el martes.</p></div><footer>Aviso legal</footer>",
    "chinese": f"<nav>{MENU}</nav><div><h1>+河水达到四十年来最高水位</h1><p>+一夜之间河水上涨了两米，下城区的居民不得不全部撤离，学校也因此停课一周，火车晚点，市长说情况正在好转，请大家放心，并且尽量留在家中等待进一步的通知。</p>"
               "<p>+消防部门星期二上午表示，没有人受伤，水位预计将在一周之内恢复正常，届时学校将重新开放，两座桥梁也会恢复通行，市政府感谢所有志愿者的帮助与支持，也感谢邻近城市派来的救援人员。</p></div>",
    "newsletter box": f"<main><h1>{HEAD}</h1><p>{ONE}</p><div class='newsletter'><p>Subscribe to our newsletter and read more each morning.</p></div><p>{TWO}</p></main>",
    "breadcrumbs": f"<div class='breadcrumbs'><a href='/'>Home</a> › <a href='/n'>News</a></div><div><h1>{HEAD}</h1>{TEXT}</div>",
    "copyright line in the body": f"{MENU}<h1>{HEAD}</h1>{TEXT}<p>Copyright 2024 The Paper</p>",
    "only prose": f"{TEXT}",
}


@pytest.mark.parametrize("layout", PAGES)
def test_the_article_stays_and_the_rest_goes(layout):
    page = PAGES[layout]
    main = [re.sub(r"<[^>]*>", "", m) for m in re.findall(r"\+((?:[^<]|</?a\b[^>]*>)*)", page)]
    assert html_text.default_model().text(f"<html><body>{page.replace('+', '')}</body></html>").split("\n\n") == main
