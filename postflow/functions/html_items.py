"""Post items from a search-timeline HTML fragment.

A small streaming HTML reader (the standard library's ``html.parser``) with
an element stack that knows the void elements. Classes match as whole
names, and the retweet counter is only taken inside the retweet action,
since the reply and favourite counters share its class. It returns raw
strings; cleaning and typing happen afterwards as Spark expressions.

Fields per ``js-stream-tweet`` element, in document order:

* id: its ``data-tweet-id``
* username: ``data-screen-name`` of the first element with class ``tweet``
  (the item itself or a descendant) that has one
* text: descendant text of ``p.js-tweet-text``, entities decoded, ``<br>``
  as a line break
* retweets: ``data-tweet-stat-count`` of ``.ProfileTweet-actionCount``
  inside ``.ProfileTweet-action--retweet`` (None if absent)
* epoch_ms: ``data-time-ms`` of ``.js-short-timestamp`` inside
  ``small.time`` (None if absent)
* geo: ``title`` of ``.Tweet-geo`` (None if absent)

Missing attributes of present elements give ''.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)

FIELDS = ("id", "username", "text", "retweets", "epoch_ms", "geo")
ITEMS_AT_A_TIME = 1000


class _Item:
    __slots__ = ("root", "id", "username", "parts", "text_depth", "seen_text", "retweets", "epoch_ms", "geo")

    def __init__(self, root: int, tweet_id: str):
        self.root = root
        self.id = tweet_id
        self.username = None
        self.parts: list[str] = []
        self.text_depth = 0
        self.seen_text = False
        self.retweets = None
        self.epoch_ms = None
        self.geo = None

    def row(self) -> dict:
        return {
            "id": self.id,
            "username": self.username if self.username is not None else "",
            "text": "".join(self.parts),
            "retweets": self.retweets,
            "epoch_ms": self.epoch_ms,
            "geo": self.geo,
        }


class TimelineItemParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # (tag, classes, is_text_element, item started here or None)
        self.stack: list[tuple[str, frozenset, bool, _Item | None]] = []
        self.active: list[_Item] = []
        self.items: list[_Item] = []

    def _open(self, tag: str, attrs: list[tuple[str, str | None]], void: bool) -> None:
        a = {k: (v if v is not None else "") for k, v in attrs}
        classes = frozenset(a.get("class", "").split())
        started = None
        if "js-stream-tweet" in classes:
            started = _Item(len(self.stack), a.get("data-tweet-id", ""))
            self.items.append(started)
            self.active.append(started)
        is_text = tag == "p" and "js-tweet-text" in classes
        for item in self.active:
            self._collect(item, tag, classes, a, is_text)
        if void:
            if tag == "br":
                for item in self.active:
                    if item.text_depth > 0:
                        item.parts.append("\n")
            if started is not None:
                self.active.remove(started)
            return
        self.stack.append((tag, classes, is_text, started))

    def _inside(self, item: _Item, test) -> bool:
        return any(test(tag, classes) for tag, classes, _t, _s in self.stack[item.root :])

    def _collect(self, item: _Item, tag: str, classes: frozenset, a: dict, is_text: bool) -> None:
        if item.username is None and "tweet" in classes and "data-screen-name" in a:
            item.username = a["data-screen-name"]
        if is_text:
            if item.seen_text and item.text_depth == 0:
                item.parts.append(" ")
            item.seen_text = True
            item.text_depth += 1
        if (
            item.retweets is None
            and "ProfileTweet-actionCount" in classes
            and "data-tweet-stat-count" in a
            and self._inside(item, lambda t, c: "ProfileTweet-action--retweet" in c)
        ):
            item.retweets = a["data-tweet-stat-count"]
        if (
            item.epoch_ms is None
            and "js-short-timestamp" in classes
            and "data-time-ms" in a
            and self._inside(item, lambda t, c: t == "small" and "time" in c)
        ):
            item.epoch_ms = a["data-time-ms"]
        if item.geo is None and "Tweet-geo" in classes and "title" in a:
            item.geo = a["title"]

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, tag in VOID_ELEMENTS)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, True)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                for _tag, _classes, is_text, started in self.stack[i:]:
                    if is_text:
                        for item in self.active:
                            if item.text_depth > 0:
                                item.text_depth -= 1
                    if started is not None and started in self.active:
                        self.active.remove(started)
                del self.stack[i:]
                return

    def handle_data(self, data):
        for item in self.active:
            if item.text_depth > 0:
                item.parts.append(data)


def parse_items(items_html: str | None) -> list[dict]:
    """Raw fields of every post item of a fragment, in document order."""
    if not items_html:
        return []
    parser = TimelineItemParser()
    parser.feed(items_html)
    parser.close()
    return [item.row() for item in parser.items]


def items_from_batches(batches):
    """Arrow batches of (crawl_id, page_no, items_html) -> batches of raw items.

    Pages become Python strings one by one, and items leave about
    ``ITEMS_AT_A_TIME`` at once, so a task's memory doesn't grow with its pages.
    """
    import pyarrow as pa

    names = ("crawl_id", "page_no", "item_no", *FIELDS)
    schema = pa.schema(
        [
            ("crawl_id", pa.string()),
            ("page_no", pa.int32()),
            ("item_no", pa.int32()),
            *[(f, pa.string()) for f in FIELDS],
        ]
    )
    for batch in batches:
        cols = {f: [] for f in names}
        for crawl_id, page_no, html in zip(*(batch.column(c) for c in ("crawl_id", "page_no", "items_html"))):
            crawl_id, page_no = crawl_id.as_py(), page_no.as_py()
            for n, row in enumerate(parse_items(html.as_py())):
                cols["crawl_id"].append(crawl_id)
                cols["page_no"].append(page_no)
                cols["item_no"].append(n)
                for f in FIELDS:
                    cols[f].append(row[f])
            if len(cols["id"]) >= ITEMS_AT_A_TIME:
                yield pa.RecordBatch.from_pydict(cols, schema=schema)
                cols = {f: [] for f in names}
        if cols["id"]:
            yield pa.RecordBatch.from_pydict(cols, schema=schema)


RAW_ITEM_SCHEMA = (
    "crawl_id string, page_no int, item_no int, id string, username string, text string, "
    "retweets string, epoch_ms string, geo string"
)
