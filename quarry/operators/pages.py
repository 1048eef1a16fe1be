"""Text extraction from stored HTML pages, one Arrow batch of pages at a time.

Spark's ``xpath`` functions need well-formed XML, which ordinary pages are not,
so :func:`select_text` runs the standard library's ``html.parser`` inside
``mapInPandas``: pages stay distributed, each task parses its own batch, and
only the selected texts (``array<string>`` per selector) come back to the JVM.
Everything after that (slicing, alignment, number parsing) is column
expressions.

Selectors are the simple CSS forms the pages need: ``tag``, ``.class``, ``#id``,
``[attr=value]`` and their combinations, joined by the descendant combinator
(a space).  An element's text joins all its descendant text with entities
decoded; an element left unclosed runs to where its parent closes or the page
ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame

_STEP = re.compile(r"^(?P<tag>[a-zA-Z][\w-]*)?(?P<rest>(?:[.#][\w-]+|\[[\w-]+=[^\]]+\])*)$")
_PART = re.compile(r"([.#])([\w-]+)|\[([\w-]+)=([^\]]+)\]")

# Elements that never have content or an end tag.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


def parse_selector(selector: str) -> list[dict]:
    """Split a selector into descendant steps of {tag, id, classes, attrs}."""
    steps = []
    for raw in selector.split():
        m = _STEP.match(raw)
        if not m:
            raise ValueError(f"unsupported selector step: {raw!r}")
        step = {"tag": (m.group("tag") or "").lower() or None, "id": None, "classes": [], "attrs": {}}
        for kind, name, attr, value in _PART.findall(m.group("rest")):
            if kind == ".":
                step["classes"].append(name)
            elif kind == "#":
                step["id"] = name
            else:
                step["attrs"][attr.lower()] = value.strip("'\"")
        steps.append(step)
    return steps


def _matches(step: dict, tag: str, attrs: dict) -> bool:
    if step["tag"] and step["tag"] != tag:
        return False
    if step["id"] and attrs.get("id") != step["id"]:
        return False
    if step["classes"]:
        have = set((attrs.get("class") or "").split())
        if not all(c in have for c in step["classes"]):
            return False
    return all(attrs.get(k) == v for k, v in step["attrs"].items())


def _matches_path(steps: list[dict], stack: list[tuple[str, dict]], tag: str, attrs: dict) -> bool:
    """The element matches the last step and its ancestors match the others in order."""
    if not _matches(steps[-1], tag, attrs):
        return False
    i = len(steps) - 2
    for anc_tag, anc_attrs in reversed(stack):
        if i < 0:
            break
        if _matches(steps[i], anc_tag, anc_attrs):
            i -= 1
    return i < 0


def extract_texts(html: str | None, selectors: Mapping[str, str]) -> dict[str, list[str]]:
    """Texts of the elements matching each selector, in document order."""
    from html.parser import HTMLParser

    compiled = {name: parse_selector(sel) for name, sel in selectors.items()}
    out: dict[str, list[str]] = {name: [] for name in selectors}
    if not html:
        return out

    class _Collector(HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=True)
            self.stack: list[tuple[str, dict]] = []
            self.open: list[list] = []  # per open element: [depth, list of (name, index)]

        def handle_starttag(self, tag, attrs):
            a = {k.lower(): (v if v is not None else "") for k, v in attrs}
            hits = []
            for name, steps in compiled.items():
                if _matches_path(steps, self.stack, tag, a):
                    out[name].append("")
                    hits.append((name, len(out[name]) - 1))
            if tag in _VOID:
                return
            self.stack.append((tag, a))
            self.open.append(hits)

        def handle_startendtag(self, tag, attrs):
            a = {k.lower(): (v if v is not None else "") for k, v in attrs}
            for name, steps in compiled.items():
                if _matches_path(steps, self.stack, tag, a):
                    out[name].append("")

        def handle_endtag(self, tag):
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i][0] == tag:
                    del self.stack[i:]
                    del self.open[i:]
                    return

        def handle_data(self, data):
            for hits in self.open:
                for name, idx in hits:
                    out[name][idx] += data

    p = _Collector()
    p.feed(html)
    p.close()
    return out


def select_text(pages: DataFrame, selectors: Mapping[str, str], keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Add one ``array<string>`` column per named selector; the html column is dropped.

    Runs as ``mapInPandas``: each task parses its own Arrow batches of pages.
    """
    names = list(selectors)
    keep_fields = [f for f in pages.schema.fields if f.name in keep]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in keep_fields] + [f"`{n}` array<string>" for n in names])
    sel = dict(selectors)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = [extract_texts(h, sel) for h in pdf["html"]]
            res = pdf[[f.name for f in keep_fields]].copy()
            for n in names:
                res[n] = [t[n] for t in texts]
            yield res

    return pages.select(*[f.name for f in keep_fields], "html").mapInPandas(run, schema)
