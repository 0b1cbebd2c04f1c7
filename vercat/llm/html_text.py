"""Main text of web pages: a recurrent network labels every block with the whole page in view."""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATH, WORDS, SHAPE, HIDDEN = 128, 256, 5, 16
INPUT = PATH + WORDS + SHAPE

#: What may stand in a tag. Quotes hold a value, with any ">" in it, only after "="; elsewhere they are stray characters.
INSIDE = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+"""
#: A drawing ends at its end tag, or like in browsers where text markup begins. One closed in itself has nothing inside.
TAG = re.compile(rf"""<!--.*?(?:-->|\Z)
    |<(?P<drawing>svg)\b{INSIDE}(?:\Z|>(?:(?<=/>)|.*?(?:</svg\s*>|(?=<(?:p|div|h[1-6]|[duo]l|li|table|blockquote|img|span)\b)|\Z)))
    |<(?P<raw>script|style|noscript|template|textarea|iframe|select)\b{INSIDE}(?:\Z|>.*?(?:</(?P=raw)\s*>|\Z))
    |<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>{INSIDE})(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)""", re.S | re.I | re.X)
WORD = re.compile(r"[^\W_]+|©")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that stand within a line of text and so don't part it.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of the first kind ends where one of the second begins.
CLOSES = {"p": frozenset("p div ul ol table h1 h2 h3 h4 h5 h6 article section aside nav header footer form blockquote pre".split()),
          "li": frozenset(["li"]), "td": frozenset("td th tr".split()), "th": frozenset("td th tr".split()),
          "tr": frozenset(["tr"]), "dt": frozenset("dt dd".split()), "dd": frozenset("dt dd".split()),
          "option": frozenset(["option"]), "head": frozenset(["body"])}


@lru_cache(maxsize=1 << 16)
def _slot(name: str, size: int) -> int:
    return zlib.crc32(name.encode("utf-8", "surrogatepass")) % size


@lru_cache(maxsize=1 << 14)
def _element(name: str, rest: str) -> tuple[int, ...]:
    """The slots of an element's name and of the words in its class, id and role."""
    found = [_slot(name, PATH)]
    for m in NAMES.finditer(rest):
        found += [_slot("." + w, PATH) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower()) if w]
    return tuple(found)


def blocks(page: str | None) -> list[tuple[str, tuple[tuple[int, ...], ...], int]]:
    """The page's text blocks in order: text, path of elements, and characters inside links.

    Comments, scripts, styles and other raw elements have no text. Character
    references are decoded, and white space becomes one space. Unclosed and
    stray tags are tolerated.
    """
    out, parts, open_, linked, link_from, at, size = [], [], [], 0, None, 0, 0
    page = page or ""

    def flush() -> None:
        nonlocal parts, linked, size, link_from
        text = "".join(parts)
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            inside = linked + (size - link_from if link_from is not None else 0)
            out.append((text, tuple(e[1] for e in open_), inside))
        parts, linked, size = [], 0, 0
        link_from = None if link_from is None else 0

    for m in TAG.finditer(page):
        if m.start() > at:
            parts.append(page[at:m.start()])
            size += m.start() - at
        at = m.end()
        name = m["name"]
        if name is None:
            if m["raw"] or m["drawing"]:
                parts.append(" ")
            continue
        name = name.lower()
        if name in INLINE:
            if name == "a":
                if link_from is not None:
                    linked += size - link_from
                link_from = None if m["end"] else size
            continue
        flush()
        if name in VOID:
            continue
        if m["end"]:
            for k in range(len(open_) - 1, -1, -1):
                if open_[k][0] == name:
                    del open_[k:]
                    break
        else:
            while open_ and name in CLOSES.get(open_[-1][0], ()):
                open_.pop()
            open_.append((name, _element(name, m["rest"])))
    if at < len(page):
        parts.append(page[at:])
        size += len(page) - at
    flush()
    return out


def block_vectors(found: list) -> np.ndarray:
    """One row per block: elements and names on its path, all its words hashed, and its length and links."""
    x = np.zeros((len(found), INPUT), np.float32)
    for i, (text, path, linked) in enumerate(found):
        x[i, [s for e in path for s in e]] = 1
        words = WORD.findall(text.lower())
        if words:
            different = set(words)  # so that a word said many times doesn't drown the others
            x[i, PATH:PATH + WORDS] = np.bincount([_slot(w, WORDS) for w in different], minlength=WORDS) / (len(different) + 4) ** 0.5
        x[i, PATH + WORDS:] = (np.log1p(len(words)) / 4, min(1.0, linked / len(text)), text[-1] in ".!?\"'",
                               i / len(found), 1)
    return x


class BlockLabeller:
    """A bidirectional LSTM with a logistic output per block."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        size = INPUT + HIDDEN
        self.w = {d: (rng.standard_normal((size, 4 * HIDDEN)) / np.sqrt(size)).astype(np.float32) for d in ("on", "back")}
        self.w["out"] = (rng.standard_normal((2 * HIDDEN + 1, 1)) * 0.1).astype(np.float32)

    def _run(self, x: np.ndarray, mask: np.ndarray, w: np.ndarray, steps: range, keep: list | None) -> np.ndarray:
        """Hidden states over time; padding leaves the state at zero. ``keep`` gets what the gradient needs."""
        n = x.shape[0]
        h, c = np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32)
        out = np.zeros((*x.shape[:2], HIDDEN), np.float32)
        given = x @ w[:INPUT]
        for t in steps:
            z = given[:, t] + h @ w[INPUT:]
            gates = 1 / (1 + np.exp(-z[:, :3 * HIDDEN]))
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
            g = np.tanh(z[:, 3 * HIDDEN:])
            before, state = c, h
            c = (f * c + i * g) * mask[:, t, None]
            lid = np.tanh(c)
            h = o * lid
            out[:, t] = h
            if keep is not None:
                keep.append((t, i, f, o, g, before, state, lid))
        return out

    def probabilities(self, x: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The chance that each block belongs to the main text."""
        length = x.shape[1]
        sides = [self._run(x, mask, self.w[d], steps, None if keep is None else keep.setdefault(d, []))
                 for d, steps in (("on", range(length)), ("back", range(length - 1, -1, -1)))]
        joined = np.concatenate([*sides, np.ones((*x.shape[:2], 1), np.float32)], axis=2)
        if keep is not None:
            keep["joined"] = joined
        return 1 / (1 + np.exp(-(joined @ self.w["out"])[:, :, 0]))

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy, by backpropagation through time."""
        keep: dict = {}
        error = (self.probabilities(x, mask, keep) - y) * mask / mask.sum()
        grads = {"out": np.einsum("btk,bt->k", keep["joined"], error)[:, None]}
        for side, d in enumerate(("on", "back")):
            w = self.w[d]
            from_out = error[:, :, None] * self.w["out"][side * HIDDEN:(side + 1) * HIDDEN, 0]
            dz_all = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            grad_h = np.zeros((HIDDEN, 4 * HIDDEN), np.float32)
            dh = dc = np.zeros((x.shape[0], HIDDEN), np.float32)
            for t, i, f, o, g, before, state, lid in reversed(keep[d]):
                dh = dh + from_out[:, t]
                dc = (dc + dh * o * (1 - lid * lid)) * mask[:, t, None]
                dz = np.concatenate((dc * g * i * (1 - i), dc * before * f * (1 - f), dh * lid * o * (1 - o), dc * i * (1 - g * g)), axis=1)
                dz_all[:, t] = dz
                grad_h += state.T @ dz
                dh, dc = dz @ w[INPUT:].T, dc * f
            grads[d] = np.concatenate((np.einsum("bti,btk->ik", x, dz_all, optimize=True), grad_h))
        return grads

    def main_text(self, pages: list[list]) -> list[str]:
        """Each page's main blocks joined by spaces. Pages of similar length are run together."""
        out = [""] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        while order:
            longest = len(pages[order[-1]])
            take = order[-max(1, min(256, 8192 // longest)):]
            del order[-len(take):]
            x, mask = padded([block_vectors(pages[i]) for i in take])
            for i, p in zip(take, self.probabilities(x, mask)):
                out[i] = " ".join(b[0] for b, chance in zip(pages[i], p) if chance >= 0.5)
        return out


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, rows))
    x, mask = np.zeros((len(rows), longest, INPUT), np.float32), np.zeros((len(rows), longest), np.float32)
    for i, r in enumerate(rows):
        x[i, :len(r)], mask[i, :len(r)] = r, 1
    return x, mask


#: How sites commonly mark up the parts of a page, for the training pages. {} is the part's content.
MAIN_PARTS = ["<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<div class="content">{}</div>',
              '<div id="content"><div class="post">{}</div></div>', '<div class="article-body">{}</div>',
              '<section class="story">{}</section>', '<div class="entry-content">{}</div>', '<div id="main">{}</div>', "<div>{}</div>"]
OTHER_PARTS = {
    "menu": ["<nav><ul>{links}</ul></nav>", '<ul class="menu">{links}</ul>', '<div class="breadcrumb">{links}</div>', '<div id="nav">{links}</div>',
             '<header class="site-header"><a href="/">{short}</a><p>{short}</p></header>', "<header><h2>{short}</h2>{links}</header>",
             "<aside><h3>{short}</h3><p>{text}</p></aside>", '<div class="sidebar"><h3>{short}</h3><ul>{links}</ul><p>{text}</p></div>',
             '<aside class="related">{links}</aside>', '<div class="share social">{links}</div>',
             '<div class="related-posts"><h3>{short}</h3><ul>{links}</ul></div>', '<div class="pagination">{links}</div>'],
    "footer": ["<footer>{short}</footer>", "<footer><p>{text}</p><ul>{links}</ul></footer>", '<div class="footer">{text}</div>', '<div id="footer"><p>{short}</p></div>'],
    "advert": ['<div class="ad">{text}</div>', '<div class="ads"><p>{text}</p></div>', '<div class="advertisement">{short}</div>', '<div class="banner">{text}</div>',
               '<div class="sponsored promo"><a href="/x">{short}</a><p>{text}</p></div>', '<section class="advert">{text}</section>'],
    "notice": ['<div class="cookie-notice"><p>{text}</p><button>{word}</button></div>', '<div id="cookie-banner">{text}</div>', '<div class="notice">{text}</div>',
               '<div class="consent" role="dialog"><p>{text}</p></div>', '<div class="alert">{short}</div>', '<div class="popup modal"><p>{text}</p></div>'],
    "form": ['<form action="/s"><label>{short}</label><input name="q"><button>{word}</button></form>', "<form><p>{text}</p><button>{word}</button></form>",
             '<div class="newsletter subscribe"><h4>{short}</h4><form><label>{word}</label><input></form></div>'],
    "comment": ['<div class="comments"><h3>{short}</h3><p>{text}</p><p>{text}</p></div>', '<section id="comments"><ol><li><p>{text}</p></li><li>{text}</li></ol></section>',
                '<div class="comment"><b>{word}</b><p>{text}</p></div>', '<ul class="comment-list"><li>{text}</li><li>{text}</li></ul>']}
#: Parts that only their words tell from the main text.
PLAIN_PARTS = ["<div><p>{sign}{plain}</p></div>", "<div>{sign}{plain}</div>", "<div><p>{sign}{plain}</p><p>{plain}</p></div>"]
#: Words typical of each part, in English, German, French and Spanish.
TYPICAL_WORDS = {
    "menu": "home news contact about login products services archive startseite kontakt anmelden produkte accueil connexion produits inicio contacto productos",
    "footer": "copyright © all rights reserved terms imprint alle rechte vorbehalten impressum tous droits réservés todos los derechos reservados",
    "advert": "buy now sale offer discount shipping order today sponsored advertisement deal save jetzt kaufen angebot rabatt anzeige bestellen "
              "achetez offre promotion publicité compra ahora oferta descuento publicidad",
    "notice": "cookies accept consent privacy policy settings website browser zustimmen datenschutz einstellungen akzeptieren "
              "accepter confidentialité paramètres aceptar privacidad configuración",
    "form": "subscribe newsletter email password submit search sign abonnieren suchen senden passwort rechercher envoyer inscrire suscribirse buscar enviar",
    "comment": "reply thanks agree disagree comment posted ago antworten danke kommentar répondre merci commentaire responder gracias comentario"}
#: Frequent words of the same languages, which tell nothing about a part.
COMMON_WORDS = ("the of and to in a is that it for with as was on by this are be from at or an we you i not have "
                "der die das und in zu den mit von ist im nicht ein eine auf für wir sie es dem "
                "le la les de des et en un une est que pour dans qui sur pas nous vous du au "
                "el los las y que del se por con una para es no su lo al como más")


@lru_cache(maxsize=1)
def _stock() -> list[str]:
    """Made-up words for the training pages."""
    rng = np.random.default_rng(3)
    return ["".join(rng.choice(list("abcdefghijklmnoprstuvwzéäñ"), rng.integers(2, 9))) for _ in range(4000)]


def training_page(rng: np.random.Generator) -> tuple[list, np.ndarray]:
    """A page made up from common markup, as blocks with their labels. Marked words tell the labels and are taken out."""
    stock, common = _stock(), COMMON_WORDS.split()

    def words(low: int, high: int, typical: str | None = None, share: float = 0.0) -> str:
        """Made-up and common words, and a share of words typical of a part."""
        kinds = rng.random(rng.integers(low, high))
        telling = TYPICAL_WORDS[typical].split() if typical else []
        made = [telling[rng.integers(len(telling))] if k < share else common[rng.integers(len(common))] if k > 0.7 else stock[rng.integers(len(stock))]
                for k in kinds]
        if rng.random() < 0.06:  # some texts say little, many times
            made = [w for w in made[:4] for _ in range(rng.integers(2, 20))]
        return " ".join(made).capitalize() + ("." if high > 8 else "")

    def other(plain: float = 0.0) -> str:
        kind = list(OTHER_PARTS)[rng.integers(len(OTHER_PARTS))]
        share = rng.choice([0.0, 0.3, 0.6])
        item = ["<li><a href='/a'>{}</a></li>", "<a href='/a'>{}</a> ", "<li><a href='/a'>{}</a>"][rng.integers(3)]
        links = "".join(item.format(words(1, 4, kind, share)) for _ in range(rng.integers(2, 8)))
        parts = PLAIN_PARTS if kind in ("footer", "advert", "notice") and rng.random() < plain else OTHER_PARTS[kind]
        return parts[rng.integers(len(parts))].format(links=links, short=words(1, 7, kind, share), text=words(3, 50, kind, share),
                                                      word=words(1, 2, kind, share), plain=words(4, 25, kind, 0.5),
                                                      sign="© " if kind == "footer" and rng.random() < 0.8 else "")

    def main() -> str:
        holder = MAIN_PARTS[-1 if rng.random() < 0.25 else rng.integers(len(MAIN_PARTS))]
        # Articles use words typical of other parts too. Only where nothing else marks the article do they tell.
        shares = [0.0, 0.0, 0.05, 0.1] if holder == MAIN_PARTS[-1] else [0.0, 0.1, 0.5, 0.9]
        out = [f"<h1>{words(1, 12)}\x01</h1>"] if rng.random() < 0.9 else []
        for _ in range(int(rng.integers(1, 14))):
            kind = rng.random()
            text = words(1, 80 if kind > 0.3 else 9, list(TYPICAL_WORDS)[rng.integers(len(TYPICAL_WORDS))], rng.choice(shares))
            out.append(f"<p>{text}\x01</p>" if kind < 0.75 else f"<p><b>{text}\x01<br>" if kind < 0.83 else f"<h2>{text}\x01</h2>" if kind < 0.88
                       else f"<ul><li>{text}\x01</li><li>{text}\x01</li></ul>" if kind < 0.92 else f"<blockquote><p>{text}\x01</p></blockquote>" if kind < 0.95
                       else f"<table><tr><td>{text}\x01<td>{text}\x01</table>" if kind < 0.97 else f"<header><p>{text}\x01</p></header>" if len(out) == 1 else f"<pre>{text}\x01</pre>")
            if rng.random() < 0.05:
                out.append(other())
        return holder.format("".join(out))

    before = "".join(other(0.4) for _ in range(rng.integers(0, 4)))
    after = "".join(other(0.4) for _ in range(rng.integers(0, 4)))
    page = f"<html><head><title>{words(1, 9)}</title></head><body>{before}{main()}{after}</body></html>"
    found = blocks(page)
    return ([(t.replace("\x01", ""), p, n) for t, p, n in found], np.array(["\x01" in t for t, _, _ in found], np.float32))


@lru_cache(maxsize=2)
def trained_labeller(pages: int = 2500, rounds: int = 420, batch: int = 48, rate: float = 0.02, seed: int = 11) -> BlockLabeller:
    """A labeller fitted on ``pages`` made-up training pages with Adam; the same arguments give the same one."""
    rng = np.random.default_rng(seed)
    made = [training_page(rng) for _ in range(pages)]
    rows = [(block_vectors(b), y) for b, y in made if b]
    rows.sort(key=lambda r: len(r[0]))
    model = BlockLabeller()
    first, second = ({k: np.zeros_like(v) for k, v in model.w.items()} for _ in range(2))
    for step in range(1, rounds + 1):
        at = int(rng.integers(0, len(rows) - batch))
        x, mask = padded([r[0] for r in rows[at:at + batch]])
        y = np.zeros_like(mask)
        for i, r in enumerate(rows[at:at + batch]):
            y[i, :len(r[1])] = r[1]
        pace = rate * min(1.0, 3 * (1 - step / (rounds + 1)))
        for k, g in model.gradients(x, mask, y).items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            model.w[k] -= pace * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return model


def _texts(model: BlockLabeller):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for at in range(0, len(b), 256):  # bounds the memory of the block vectors
                part = b.iloc[at:at + 256]
                text = model.main_text([blocks(p) for p in part["html"]])
                yield pd.DataFrame({"page_id": part["page_id"].to_numpy(), "url": part["url"].to_numpy(), "text": text, "n_chars": [len(t) for t in text]})
    return run


def main_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)``: the main text of every page.

    The labeller is trained on the driver, on pages made up from common
    markup, and travels with the tasks. It reads a page's blocks in both
    directions, each as its path of elements, hashed words, length and links,
    and decides on every block with the whole page in view. Pages are parsed whole.

    Null, empty and text-free pages give an empty text. Repeated rows give the
    same text. An empty table gives no rows. Other columns are ignored.
    """
    # Ids travel as text: pandas turns whole numbers beside a null into floats, which can't hold them all.
    found = pages.select(F.col("page_id").cast("string").alias("page_id"), "url", "html").mapInPandas(
        _texts(trained_labeller()), "page_id string, url string, text string, n_chars long")
    return found.withColumn("page_id", F.col("page_id").cast("long"))


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return main_texts(spark.read.parquet(f"{folder}/pages.parquet"))
