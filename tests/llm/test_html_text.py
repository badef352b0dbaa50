"""Tests for main text extraction across page layouts. All pages and reader comments are synthetic."""

import math
import random
import re
import zlib
from collections import defaultdict

import pytest

from starfit.llm.html_layout import describe_layout
from starfit.llm.html_text import extract_main_text, compute_path_ratios
from starfit.llm.tables import read_table
from tests.llm.corpora import generate_prose, records, create_partitioned_df
from tests.support import physical_plan

A, B, C, NOTE = (
    " ".join(generate_prose(seed, n).split())
    for seed, n in (("a", 70), ("b", 50), ("c", 60), ("note", 25))
)
BODY = f"<p>{A}</p><h2>More</h2><ul><li>One<li>Two</ul><p>{B}<p>{C}</p>"
BLOCKS = [A, "More", "One", "Two", B, C]
LINKS = "".join(
    f'<li><a href="/{i}">Section number {i}, and more.</a></li>' for i in range(40)
)
PAGES = {
    "semantic elements": (
        f"<head><title>Tab</title><style>p{{}}</style><script>x = '</p>{NOTE}'</script></head><body>"
        f"<header><h1>Site</h1><p>{NOTE}</p></header><nav><ul>{LINKS}</ul></nav><!-- {NOTE} -->"
        f"<main><article><header><h1>Title</h1></header>{BODY}<aside><p>{NOTE}</p></aside></article>"
        f'<section id="comments"><h2>Replies</h2>{f"<article><p>{A} {B}</p></article>" * 9}</section></main>'
        f"<form><p>{NOTE}</p><textarea>{NOTE}</textarea></form><footer>{NOTE}</footer>",
        ["Title", *BLOCKS],
    ),
    "named boxes": (
        f'<body class="sidebar"><div class="cookieNotice"><p>{A}</p></div><div class="content-sidebar-wrap">'
        f'<div class="post has-comments"><h1><a href="/">Title</a></h1><div>{BODY}<div class="ad">{NOTE}</div></div>'
        f'</div><div class="sidebar"><p>{A}</p><p>{B}</p></div></div>',
        ["Title", *BLOCKS],
    ),
    "boxes that only their ratios tell apart": (
        f'<div class="k1"><ul>{LINKS}</ul></div><div class="k2"><p>{NOTE}</p></div><div class="k3">{BODY}</div>'
        f'<div class="k4">{f"<div><b>Reader</b><p>{NOTE}</p></div>" * 6}</div><div class="k5">{NOTE}</div>',
        BLOCKS,
    ),
    "a table layout with line breaks": (
        f"<table><tr><td><ul>{LINKS}</ul><td class=x>{A}<br><br>{B}<br>{C}<tr><td class=y>{NOTE}</table>",
        [A, f"{B} {C}"],
    ),
    "a table inside the text": (
        f"<div><p>{A}</p><table><tr><th>Year<td>2020</table><pre>  x  =\n 1</pre></div><div class=z>Small print</div>",
        [A, "Year", "2020", "x = 1"],
    ),
    "a form around the page": (
        f"<form><nav>{NOTE}</nav><div><h1>Title</h1>{BODY}</div></form>",
        ["Title", *BLOCKS],
    ),
    "a tiny article": (
        f'<div class="ad">{A}</div><article><p><b>Yes.<br></article><footer>{A}',
        ["Yes."],
    ),
    "references and inline markup": (
        "<p> Fish&nbsp;&amp;\n<i>ch</i>ips &lt;b&gt; &#233;&#x1F600; &amp;amp; <a href=x>at</a> 1 < 2"
        "<span hidden>no</span><![if x]><button>Buy</button></b></p>",
        ["Fish & chips <b> é😀 &amp; at 1 < 2"],
    ),
    "inline adverts": (
        f'<article><p>{A} <span class="ad">Buy <b>now</b>.</span> {B}</p><ins class="adsbygoogle">{NOTE}</ins>'
        f'<pre>x <span class="comment"># one</span></pre><p>{C}<span class="ad">Unclosed</p></article>',
        [f"{A} {B}", "x # one", C],
    ),
    "plain text": ("No markup", ["No markup"]),
    "a very long article": (f"<article>{f'<p>{NOTE}' * 3000}</article>", [NOTE] * 3000),
    "very deep nesting": (f"<article>{'<div>x' * 3000}", ["x"] * 3000),
    "furniture alone": (f"<ul>{LINKS}</ul><footer>{NOTE}</footer>", []),
    "empty": ("", []),
    "null": (None, []),
}


def strip_semantic_markup(page: str, scrambling: bool = True) -> str:
    """The page with a div for every semantic element, and with scrambled names or none at all."""

    def rewrite_attribute(attribute: re.Match) -> str:
        return f' {attribute[1]}="x{zlib.crc32(attribute[2].encode())}y"' * scrambling

    generic_html = re.sub(
        r"(</?)(?:article|aside|footer|form|header|main|nav|section)\b", r"\1div", page
    )
    return re.sub(r' (class|id)="([^"]*)"', rewrite_attribute, generic_html)


def wrap_in_site_template(layout: str) -> str:
    return f"<body><nav><ul>{LINKS}</ul></nav>{layout}<footer><p>{NOTE}</p></footer></body>"


STORY = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
LEAD = " ".join(generate_prose("lead", 14).split())
TITLED_BLOCKS = ["Title", A, B, C]
REPLIES = f"<article><p>{NOTE}</p></article><article><p>{A}</p></article><article><p>{B}</p></article>"
TEASERS = (
    f'<article><h2><a href="/more">Another story</a></h2><p>{NOTE}</p></article>' * 4
)
LONG_COMMENTS = f'<div class="comment"><b>Reader</b><p>{A} {B}</p></div>' * 6
RANT = " ".join(generate_prose("d", 90).split())
BYLINE = '<div class="meta"><a href="/u">Reader</a> <time>3 May</time></div>'
SIGNUP_FORM = f"<p>{NOTE}</p><input name=mail><button>Go</button>"
LAYOUTS = {
    "a wrapper named after its sidebar": (
        f'<div class="content-sidebar-wrap"><main><article><h2>Title</h2>{STORY}</article></main>'
        f"<aside><p>{NOTE}</p></aside></div>",
        TITLED_BLOCKS,
    ),
    "a title above a layout named after its sidebar": (
        f'<h1>Title</h1><div class="layout right-sidebar"><article>{STORY}</article><aside>{LINKS}</aside></div>',
        TITLED_BLOCKS,
    ),
    "a title above a post named after its comments": (
        f'<h1>Title</h1><article class="post comments-open">{STORY}</article>',
        TITLED_BLOCKS,
    ),
    "a form around a lesser title": (
        f"<form><article><h2>Title</h2>{STORY}</article></form>",
        TITLED_BLOCKS,
    ),
    "a wrapped post before longer comments": (
        f'<div class="content-sidebar-wrap"><div class="post"><h1>Title</h1><p>{A}</p><p>{B}</p></div></div>'
        f'<div id="comments"><h2>Six replies</h2>{LONG_COMMENTS}</div>',
        ["Title", A, B],
    ),
    "a short lead and a long body": (
        f'<main><div class="lead"><p>{LEAD}</p></div><div class="body">{STORY}</div></main>',
        [LEAD, A, B, C],
    ),
    "a title, a lead and a body with nothing around them": (
        f'<h1>Title</h1><div class="lead">{LEAD}</div><div class="body">{STORY}</div>',
        ["Title", LEAD, A, B, C],
    ),
    "a long and a short section": (
        f'<main><section><h1>Title</h1>{STORY}</section><section class="end"><p>{LEAD}</p></section></main>',
        [*TITLED_BLOCKS, LEAD],
    ),
    "a short and a long section": (
        f"<main><section><h1>Title</h1><p>{LEAD}</p></section><section>{STORY}</section></main>",
        ["Title", LEAD, A, B, C],
    ),
    "sections inside the post": (
        f"<article><h1>Title</h1>{STORY}{f'<section><h2>More</h2><p>{B}</p></section>' * 3}</article>",
        TITLED_BLOCKS + ["More", B] * 3,
    ),
    "a box for each paragraph": (
        f"<article><header><h1>Title</h1><p>{LEAD}</p></header>{f'<div><p>{A}</p></div>' * 8}</article>",
        ["Title", LEAD, *[A] * 8],
    ),
    "a story before teasers": (
        f"<main><div><h1>Title</h1>{STORY}</div>{TEASERS}</main>",
        TITLED_BLOCKS,
    ),
    "an untitled story after a row of teasers": (
        f"<div>{TEASERS}</div><div>{STORY}</div>",
        [A, B, C],
    ),
    "replies beside the post": (
        f"<main><article><h1>Title</h1>{STORY}</article>{REPLIES}</main>",
        TITLED_BLOCKS,
    ),
    "replies inside the post": (
        f"<article><h1>Title</h1>{STORY}<h2>Three replies</h2>{REPLIES}</article>",
        TITLED_BLOCKS,
    ),
    "one long comment": (
        f'<main><article><h1>Title</h1>{STORY}</article><div class="comment">{BYLINE}<p>{RANT}</p></div></main>',
        TITLED_BLOCKS,
    ),
    "one long comment above a form": (
        f'<div class="post"><h1>Title</h1>{STORY}</div><div id="comments"><h3>One reply</h3>'
        f'<div class="comment">{BYLINE}<p>{RANT}</p></div><form><textarea></textarea></form></div>',
        TITLED_BLOCKS,
    ),
    "a list of comments with bylines": (
        f'<div class="post"><h1>Title</h1>{STORY}</div>'
        f'<div id="comments"><h3>Replies</h3><ol>{f"<li>{BYLINE}<p>{RANT}</p></li>" * 6}</ol></div>',
        TITLED_BLOCKS,
    ),
    "a list of comments with reply links": (
        f'<main><div class="post"><h1>Title</h1>{STORY}</div>'
        f"<ol>{f'<li><cite>Reader</cite><p>{RANT}</p><a href=r>Reply</a></li>' * 6}</ol></main>",
        TITLED_BLOCKS,
    ),
    "a sidebar with a paragraph": (
        f'<div class="wrap"><div class="content"><h1>Title</h1>{STORY}</div><div class="sidebar"><h3>About</h3>'
        f"<p>{NOTE}</p><ul>{'<li><a href=x>Old story</a>' * 5}</ul></div></div>",
        TITLED_BLOCKS,
    ),
    "a form after the post": (
        f"<main><article><h1>Title</h1>{STORY}</article><form>{SIGNUP_FORM}</form></main>",
        TITLED_BLOCKS,
    ),
    "a form inside the post": (
        f"<article><h1>Title</h1><p>{A}<form>{SIGNUP_FORM}</form><p>{B}<p>{C}</article>",
        TITLED_BLOCKS,
    ),
    "a notice that is longer than the post": (
        f'<div class="cookie"><p>{RANT}</p><button>OK</button></div><div class="c"><h1>Title</h1><p>{B}</p></div>',
        ["Title", B],
    ),
    "a short listing in a subsection": (
        f'<div class="doc"><h1>Title</h1><p>{A}</p><div class="section"><h2>More</h2><p>{B}</p>'
        f'<div class="highlight"><pre>x = 1</pre></div><p>{C}</p></div></div>',
        ["Title", A, "More", B, "x = 1", C],
    ),
    "a last listing with a button": (
        f'<div class="post"><h1>Title</h1>{STORY}<div class="code"><button>Copy</button><pre>{NOTE}</pre></div></div>',
        [*TITLED_BLOCKS, NOTE],
    ),
    "a short list between longer parts": (
        f'<main><h1>Title</h1><p>{LEAD}</p><div class="needs"><h2>Needs</h2><ul><li>Flour<li>Water</ul></div>'
        f'<div class="steps"><h2>Steps</h2><ol><li>{A}<li>{B}</ol></div></main>',
        ["Title", LEAD, "Needs", "Flour", "Water", "Steps", A, B],
    ),
    "headed list items with a link each": (
        f'<div class="post"><h1>Title</h1><p>{LEAD}</p>'
        f"<ol>{f'<li><h3>More</h3><p>{A}</p><a href=x>Buy it</a></li>' * 3}</ol></div>",
        ["Title", LEAD, *["More", A] * 3],
    ),
    "a last section that links to its source": (
        f'<main><div class="a"><h1>Title</h1><p>{A}</p><p>{B}</p></div>'
        f'<div class="b"><h2>More</h2><p>{C}</p><p><a href=x>Source</a></p></div></main>',
        ["Title", A, B, "More", C, "Source"],
    ),
}
for name, (layout, content) in LAYOUTS.items():
    PAGES[f"{name}, alone"] = layout, content
    PAGES[f"{name}, on a site"] = wrap_in_site_template(layout), content
    PAGES[f"{name}, with scrambled names"] = (
        strip_semantic_markup(wrap_in_site_template(layout)),
        content,
    )
    PAGES[f"{name}, without names"] = (
        strip_semantic_markup(wrap_in_site_template(layout), scrambling=False),
        content,
    )
SCHEMA = "page_id long, url string, html string, text int"


@pytest.fixture(scope="module")
def extracted(spark):
    return records(
        extract_main_text(
            create_partitioned_df(
                spark, [(None, name, PAGES[name][0], 0) for name in PAGES] * 2, SCHEMA
            )
        )
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_main_content(extracted, name):
    assert [record["text"] for record in extracted if record["url"] == name] == [
        "\n\n".join(PAGES[name][1])
    ] * 2


def test_standard_pages_extract_same_text_without_semantic_markup(spark, standard):
    baseline_rows = extract_main_text(read_table(spark, standard, "pages")).collect()
    pages_df = create_partitioned_df(
        spark,
        [
            (page.page_id, page.text, strip_semantic_markup(page.html), 0)
            for page in baseline_rows
        ],
        SCHEMA,
    )
    assert all(
        record["text"] == record["url"]
        for record in records(extract_main_text(pages_df))
    )


def test_path_ratios_match_hand_computed_values(spark):
    page = "<div><h2>Four</h2><p>One, two.</p><p>Six <a href=x>links.</a></p></div><div>A!</div><div>B, c!</div>"
    (record,) = records(
        compute_path_ratios(create_partitioned_df(spark, [(1, None, page, 0)], SCHEMA))
    )
    expected = [(4 / 16, 0, 1, 0), (13, 3 * 13 / 19, 13 / 19, 0), (7 / 2, 3 / 2, 1, 1)]
    assert [tuple(path.values()) for path in record["paths"]] == list(
        map(pytest.approx, expected)
    )


def reference_main_text(page: str, min_score: float) -> str:
    blocks, regions = describe_layout(page)
    path_chars, path_link_chars, region_chars, region_punctuation = (
        defaultdict(float) for _ in range(4)
    )
    for block in blocks:
        path_chars[block.path] += len(block.text)
        path_link_chars[block.path] += block.link_chars
    non_link_ratios = {
        path: 1 - path_link_chars[path] / path_chars[path] for path in path_chars
    }
    for block in blocks:
        block_weight = (
            non_link_ratios[block.path]
            / regions[block.region].n_boxes
            / (16 if block.is_heading else 1)
        )
        region_chars[block.region] += block_weight * len(block.text)
        region_punctuation[block.region] += block_weight * sum(
            map(block.text.count, ".,;:!?")
        )
    content_scores = [
        math.sqrt(region_chars[i] * (1 + region_punctuation[i]))
        for i in range(len(regions))
    ]
    region_scores = [
        s * r.n_boxes**0.25 * r.weight * r.stature * (1 + 8 * r.title_pull)
        for s, r in zip(content_scores, regions)
    ]
    if not blocks or (
        (core := regions[core_index := region_scores.index(max(region_scores))]).weight
        < 1
        and max(region_scores) < 4
    ):
        return ""

    is_content = {None: False}
    relative_weights = [
        min(1, regions[block.region].weight / core.weight) for block in blocks
    ]
    for i, (block, relative_weight) in enumerate(zip(blocks, relative_weights)):
        in_core = core.first <= i < core.end
        in_outer_range = core.outer_first <= i < core.outer_end
        proximity = relative_weight * max(in_core, core.seclusion * in_outer_range)
        threshold = 16**proximity * max(
            150, content_scores[core_index] * core.stature
        ) ** (1 - proximity)
        in_core_text = (
            block.region == core_index or core.text_first <= i < core.text_end
        )
        relative_score = (
            1
            if in_core_text
            else regions[block.region].solidity
            * content_scores[block.region]
            / threshold
        )
        is_content[i] = (
            non_link_ratios[block.path] * min(1, relative_weight * relative_score)
            >= min_score
        )
    content_indices = [
        i for i in range(core.outer_first, core.outer_end) if is_content[i]
    ]
    for i in range(min(content_indices, default=0), max(content_indices, default=0)):
        relative_score = (
            1 if core.first <= i < core.end else regions[blocks[i].region].solidity
        )
        is_content[i] |= (
            non_link_ratios[blocks[i].path] * relative_weights[i] * relative_score
            >= min_score
        )
    return "\n\n".join(
        block.text
        for i, (block, relative_weight) in enumerate(zip(blocks, relative_weights))
        if (is_content[i] and not block.is_label)
        or (
            relative_weight >= min_score
            and (i == core.title or is_content[block.leads_to])
        )
    )


@pytest.mark.parametrize("min_score", [0.003, 0.11, 0.45, 0.9])
def test_ratios_smoothing_and_threshold_match_reference(spark, min_score):
    pages_df = create_partitioned_df(
        spark, [(1, None, page, 0) for page, _ in PAGES.values()], SCHEMA
    )
    for record in records(extract_main_text(pages_df, min_score)):
        assert record["text"] == reference_main_text(record["html"] or "", min_score)


def test_random_malformed_html_matches_reference(spark):
    tags = "a article b body br button div form h1 h2 header input ins li main nav p script section span table td tr"
    attributes = ["", "", " href=x", " class=ad", ' class="post comments"', " hidden"]
    fragments = [
        f"<{tag}{attribute}>" for tag in tags.split() for attribute in attributes
    ] + [f"</{tag}>" for tag in tags.split()] * 4
    fragments += ["x", NOTE, " ", "&amp;", "&#xD800;", "<", "<![", "</>"] * 15
    malformed_pages = [
        "".join(random.Random(seed).choices(fragments, k=seed % 70))
        for seed in range(1500)
    ]
    for record in records(
        extract_main_text(
            create_partitioned_df(
                spark, [(1, None, page, 0) for page in malformed_pages], SCHEMA
            ),
            0.4501,
        )
    ):
        assert record["text"] == reference_main_text(record["html"], 0.4501)


def test_pages_are_parsed_once_and_not_shuffled(table):
    plan = physical_plan(extract_main_text(table([(1, None, "x", 0)], SCHEMA)))
    assert plan.count("parse(") == 1 and "Exchange" not in plan


def test_empty_input_returns_no_rows(spark):
    assert records(extract_main_text(create_partitioned_df(spark, [], SCHEMA))) == []
