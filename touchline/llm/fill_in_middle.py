"""Rewriting documents so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix, which are put in another order
behind marks.  All texts of a batch are moved at once: a difference array
over the batch's bytes notes where the displacement from input to output
changes, its running sum is the displacement of every byte, and one numpy
scatter writes the output.  Reading the marks of an output gives the same
displacements, and a gather restores the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.common import SPACE, slices_by_size

# Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FORMS = ("plain", "psm", "spm")
# Per cent of texts that are rearranged, and per cent of these that begin with the suffix.
RATE = 50
SUFFIX_FIRST = 80
SEED = 42

# Text bytes rearranged together, and moved by one scatter.
_BATCH_BYTES = 1 << 22
_MOVE_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACE)] = True


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes, end to end, and where each text starts in them, plus the end."""
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def _displacements(starts: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(from, to, places)``: where the bytes of each stretch of the input lie in the output.

    Segment ``i`` begins at ``starts[i]`` (in order) and is displaced by ``shifts[i]``.
    """
    changes = np.diff(shifts, prepend=0)
    carried = 0
    for start in range(0, size, _MOVE_BYTES):
        end = min(start + _MOVE_BYTES, size)
        first, last = np.searchsorted(starts, (start, end))
        shift = np.zeros(end - start, np.int64)
        # Empty segments begin where the next one does, so several changes can meet.
        np.add.at(shift, starts[first:last] - start, changes[first:last])
        shift[0] += carried
        np.cumsum(shift, out=shift)
        carried = shift[-1]
        yield start, end, shift + np.arange(start, end)


def _layout(form: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where prefix, middle and suffix lie in each output, where their marks do, and output sizes.

    ``sizes`` has a row per text with the sizes of its three parts.
    """
    prefix, middle, suffix = sizes.T
    mark = len(PREFIX)
    plain, psm = form == 0, form == 1
    at_prefix = np.where(psm, mark, 2 * mark + suffix)
    at_suffix = np.where(psm, 2 * mark + prefix, mark)
    at_middle = 3 * mark + prefix + suffix
    parts = np.stack([np.where(plain, 0, at_prefix), np.where(plain, prefix, at_middle),
                      np.where(plain, prefix + middle, at_suffix)], axis=1)
    marks = np.stack([at_prefix, at_middle, at_suffix], axis=1) - mark
    return parts, marks, sizes.sum(axis=1) + np.where(plain, 0, 3 * mark)


def rearrange(data: np.ndarray, offsets: np.ndarray, form: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Output bytes and offsets of texts cut at ``cuts``: two places in ``data`` per text."""
    edges = np.column_stack([offsets[:-1], cuts, offsets[1:]])
    parts, marks, sizes = _layout(form, np.diff(edges, axis=1))
    out_offsets = np.concatenate([[0], np.cumsum(sizes)])
    starts = edges[:, :3].ravel()
    shifts = (out_offsets[:-1, None] + parts).ravel() - starts
    out = np.empty(out_offsets[-1], np.uint8)
    for start, end, places in _displacements(starts, shifts, len(data)):
        out[places] = data[start:end]
    moved = form > 0
    for mark, at in zip((PREFIX, MIDDLE, SUFFIX), (out_offsets[:-1, None] + marks)[moved].T):
        out[at[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    return out, out_offsets


def restore_bytes(data: np.ndarray, offsets: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that outputs were made from, by their marks."""
    mark = len(PREFIX)
    sizes = np.zeros((len(form), 3), np.int64)
    sizes[:, 0] = np.diff(offsets)
    for i in np.flatnonzero(form):
        output = data[offsets[i]:offsets[i + 1]].tobytes()
        at_middle = output.index(MIDDLE)
        # The form tells which mark comes second; the part before it comes first.
        second = output.index(SUFFIX if form[i] == 1 else PREFIX)
        parts = second - mark, at_middle - second - mark
        prefix, suffix = parts if form[i] == 1 else parts[::-1]
        sizes[i] = prefix, len(output) - at_middle - mark, suffix
    parts, _, _ = _layout(form, sizes)
    text_offsets = np.concatenate([[0], np.cumsum(sizes.sum(axis=1))])
    starts = (text_offsets[:-1, None] + np.cumsum(sizes, axis=1) - sizes).ravel()
    shifts = (offsets[:-1, None] + parts).ravel() - starts
    text = np.empty(text_offsets[-1], np.uint8)
    for start, end, places in _displacements(starts, shifts, len(text)):
        text[start:end] = data[places]
    return text, text_offsets


def _unit_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of all units in ``data``, and each text's first place among them, plus the end.

    A unit is a word with the white space before it; white space that no word
    follows is a unit too.
    """
    last = np.zeros(len(data), bool)
    last[offsets[1:][np.diff(offsets) > 0] - 1] = True
    space = _IS_SPACE[data]
    follows = np.concatenate([space[1:], [True]])
    ends = np.flatnonzero(last | (~space & follows)) + 1
    return ends, np.concatenate([[0], np.searchsorted(ends, offsets[1:], side="right")])


def _transform(batches):
    for batch in slices_by_size(batches, "text", _BATCH_BYTES):
        data, offsets = _bytes(batch["text"])
        ends, firsts = _unit_ends(data, offsets)
        n = np.diff(firsts)
        units = np.sort(np.column_stack([batch[c].to_numpy() % (n + 1) for c in ("cut_a", "cut_b")]), axis=1)
        # Before the first unit is the start of the text; the added 0 is never chosen otherwise.
        cuts = np.where(units == 0, offsets[:-1, None], np.append(ends, 0)[firsts[:-1, None] + units - 1])
        form = batch["form"].to_numpy()
        out, out_offsets = rearrange(data, offsets, form, cuts)
        chars = [(_chars(data[start:a]), _chars(data[a:b])) if f else (None, None)
                 for f, start, (a, b) in zip(form, offsets, cuts)]
        prefix, middle = zip(*chars)
        yield pa.RecordBatch.from_arrays(
            [batch["doc"], pa.array(n, pa.int64()), pa.array([FORMS[f] for f in form]), pa.array(prefix, pa.int64()),
             pa.array(middle, pa.int64()), _texts(out, out_offsets)],
            names=["doc", "n", "form", "prefix_chars", "middle_chars", "output"])


def _chars(data: np.ndarray) -> int:
    """Code points in UTF-8 bytes: those that don't go on with an earlier byte's."""
    return int(np.count_nonzero(data & 0xC0 != 0x80))


def _dice(seed: int, id_col: str) -> list[Column]:
    """Four numbers from 0 to 2**32 - 1 that only the seed and the id decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: int = RATE,
                   suffix_first: int = SUFFIX_FIRST, seed: int = SEED) -> DataFrame:
    """One row per row of ``docs``: its id, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``n`` counts the text's units: words with the white space before them, and
    white space at the end.  Cuts fall between units.  ``form`` tells the
    order in ``output``: 'psm' is prefix, suffix, middle, and 'spm' begins
    with the suffix.  'plain' texts are unchanged and have no lengths of parts:
    those that aren't drawn, that are NULL or empty, and that hold a mark
    already.  Draws depend on the seed and the id alone, so a rerun gives the
    same output; rows that share an id, or have none, share their draws.
    """
    one, two, three, four = _dice(seed, id_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = text.contains(PREFIX.decode()) | text.contains(SUFFIX.decode()) | text.contains(MIDDLE.decode())
    form = F.when((text == "") | marked | (three % 100 >= rate), 0).when(four % 100 < suffix_first, 2).otherwise(1)
    moved = docs.select(F.col(id_col).alias("doc"), text.alias("text"), one.alias("cut_a"), two.alias("cut_b"),
                        form.alias("form")).mapInArrow(
        _transform, f"doc {docs.schema[id_col].dataType.simpleString()}, n long, form string, prefix_chars long, "
                    "middle_chars long, output string")
    return moved.withColumnRenamed("doc", id_col)


def restore(rearranged: DataFrame, text_col: str = "text") -> DataFrame:
    """What ``fill_in_middle`` returned, with the texts it was made from in ``text_col``.

    Only ``output`` and ``form`` are read.
    """
    def run(batches):
        for batch in slices_by_size(batches, "output", _BATCH_BYTES):
            form = np.array([FORMS.index(f) for f in batch["form"].to_pylist()], np.int64)
            yield batch.append_column(text_col, _texts(*restore_bytes(*_bytes(batch["output"]), form)))

    return rearranged.drop(text_col).mapInArrow(run, T.StructType([*rearranged.drop(text_col).schema.fields,
                                                                  T.StructField(text_col, T.StringType())]))


def rearrangement_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``fill_in_middle`` with digests in place of its outputs and of the texts restored from them."""
    restored = restore(fill_in_middle(docs, id_col, text_col), "restored")
    return restored.select(id_col, "n", "form", "prefix_chars", "middle_chars",
                           F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
