"""Recursive smoothing (seeded EMA, MACD signal, Wilder RSI and ATR) as a blocked scan.

A window frame cannot read its own previous output, so these recurrences
run in a pandas kernel. To keep any one task bounded, a series is cut into
position blocks (see ``positions.with_blocks``) and scanned in two passes:

1. Every block except the last of its series is summarised. Past the seed
   rows every recurrence is affine in the state entering the block
   (``y = b*y_prev + u``), so a block is described by its length and the end
   state it would reach from a zero start; the MACD signal, which smooths the
   difference of two EMAs, also records how it responds to their entry states.
2. The summaries of a series (one small row per block) are folded in block
   order into the exact entry state of every block.
3. Every block is scanned again from its entry state, giving the same values
   as one sequential pass over the whole series.

Series shorter than one block skip steps 1 and 2. The fold holds one row
per block, so its size is the series length divided by the block size.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxloom import SERIES
from fxloom.operators.positions import BLOCK, SERIES_ROWS
from fxloom.session import materialize, ship_package

NAN = float("nan")


@dataclass(frozen=True)
class Smoothing:
    """Which recursive indicators to compute, and their lengths.

    ``ema``: seeded EMAs of close, output ``ema_{n}``. ``macd``: (fast, slow,
    signal), output ``macd_{f}_{s}``, ``macd_signal_{f}_{s}``, ``macd_hist_{f}_{s}``.
    ``rsi``: output ``rsi_{n}`` from column ``dclose``. ``atr``: output
    ``atr_{n}`` from column ``true_range``. With ``own``, the names of columns that
    hold a series' own fast and slow MACD length and RSI length, those lengths
    count, while the outputs keep the names of the common ones.
    """

    ema: tuple[int, ...] = ()
    macd: tuple[int, int, int] | None = None
    rsi: int | None = None
    atr: int | None = None
    own: tuple[str, str, str] | None = None
    states: tuple[str, ...] = field(init=False, default=())

    def __post_init__(self):
        names: list[str] = []
        for n in self.ema:
            names += [f"e{n}_v", f"e{n}_c", f"e{n}_s"]
        if self.macd:
            names += ["mf_v", "mf_c", "mf_s", "ms_v", "ms_c", "ms_s", "sg_v", "sg_c", "sg_s"]
        if self.rsi:
            names += ["rg_n", "rl_n", "r_d", "r_c"]
        if self.atr:
            names += ["a_n", "a_d", "a_c"]
        object.__setattr__(self, "states", tuple(names))

    def of(self, row) -> "Smoothing":
        """The lengths of the series that ``row`` belongs to."""
        if not self.own:
            return self
        fast, slow, rsi = (int(row[c]) for c in self.own)
        return replace(self, macd=(fast, slow, self.macd[2]), rsi=rsi, own=None)

    def outputs(self) -> list[str]:
        cols = [f"ema_{n}" for n in self.ema]
        if self.macd:
            f, s, _ = self.macd
            cols += [f"macd_{f}_{s}", f"macd_signal_{f}_{s}", f"macd_hist_{f}_{s}"]
        if self.rsi:
            cols.append(f"rsi_{self.rsi}")
        if self.atr:
            cols.append(f"atr_{self.atr}")
        return cols

    def longest_seed(self) -> int:
        seeds = [n for n in self.ema]
        if self.macd:
            seeds.append(self.macd[1] + self.macd[2])
        seeds += [n + 1 for n in (self.rsi, self.atr) if n]
        return max(seeds, default=1)


# --- recurrences, run by the compiled exponential mean of pandas -------------

def _recur(x: np.ndarray, alpha: float, y: float) -> np.ndarray:
    """y_t = (1 - alpha) * y_(t-1) + alpha * x_t from the entry value ``y``."""
    return pd.Series(np.concatenate(([y], x))).ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]


def _ema(x: np.ndarray, n: int, v: float, c: float, s: float):
    """Seeded EMA: NaN inputs are skipped; the n-th valid input emits the mean of the first n."""
    at = np.flatnonzero(~np.isnan(x))
    out, values = np.full(len(x), NAN), x[at]
    seed = int(min(max(n - c, 0), len(values)))
    if seed:
        s += float(np.cumsum(values[:seed])[-1])
        if c + seed == n:
            v = out[at[seed - 1]] = s / n
    if len(values) > seed:
        out[at[seed:]] = _recur(values[seed:], 2.0 / (n + 1), v)
        v = float(out[at[-1]])
    return out, v, c + len(values), s


def _wilder(x: np.ndarray, n: int, big_n: float, d: float, c: float):
    """Weight-normalised Wilder smoothing: N = x + b*N, D = 1 + b*D; N/D from the n-th input."""
    at = np.flatnonzero(~np.isnan(x))
    out_n, out_d = np.full(len(x), NAN), np.full(len(x), NAN)
    if len(at):
        sums = _recur(x[at], 1.0 / n, big_n / n) * n
        weights = _recur(np.ones(len(at)), 1.0 / n, d / n) * n
        shown = c + np.arange(1, len(at) + 1) >= n
        out_n[at[shown]], out_d[at[shown]] = sums[shown], weights[shown]
        big_n, d = float(sums[-1]), float(weights[-1])
    return out_n, out_d, big_n, d, c + len(at)


def _last_from_zero(u: np.ndarray, alpha: float) -> float:
    return float(_recur(u, alpha, 0.0)[-1])


def _values(s: pd.Series) -> np.ndarray:
    return s.astype("float64").to_numpy(na_value=np.nan)


def _gain_loss(change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.where(np.isnan(change), NAN, np.maximum(change, 0.0)), np.where(np.isnan(change), NAN, np.maximum(-change, 0.0))


class _Kernel:
    def __init__(self, spec: Smoothing):
        self.spec = spec

    def run(self, pdf: pd.DataFrame, st: dict[str, float]) -> tuple[dict[str, np.ndarray], dict[str, float]]:
        """Exact sequential scan of one block from entry state ``st``."""
        spec, out, st = self.spec, {}, dict(st)
        close = _values(pdf["close"])
        for n in spec.ema:
            out[f"ema_{n}"], st[f"e{n}_v"], st[f"e{n}_c"], st[f"e{n}_s"] = _ema(
                close, n, st[f"e{n}_v"], st[f"e{n}_c"], st[f"e{n}_s"])
        if spec.macd:
            f, s, g = spec.macd
            ef, st["mf_v"], st["mf_c"], st["mf_s"] = _ema(close, f, st["mf_v"], st["mf_c"], st["mf_s"])
            es, st["ms_v"], st["ms_c"], st["ms_s"] = _ema(close, s, st["ms_v"], st["ms_c"], st["ms_s"])
            line = ef - es
            sig, st["sg_v"], st["sg_c"], st["sg_s"] = _ema(line, g, st["sg_v"], st["sg_c"], st["sg_s"])
            out[f"macd_{f}_{s}"] = line
            out[f"macd_signal_{f}_{s}"] = sig
            out[f"macd_hist_{f}_{s}"] = line - sig
        if spec.rsi:
            n = spec.rsi
            gain, loss = _gain_loss(_values(pdf["dclose"]))
            c0 = st["r_c"]
            gn, dd, st["rg_n"], _, _ = _wilder(gain, n, st["rg_n"], st["r_d"], c0)
            ln, _, st["rl_n"], st["r_d"], st["r_c"] = _wilder(loss, n, st["rl_n"], st["r_d"], c0)
            up, down = gn / dd, ln / dd
            moved = up + down
            out[f"rsi_{n}"] = 100.0 * up / np.where(moved == 0, NAN, moved)
        if spec.atr:
            n = spec.atr
            tr = _values(pdf["true_range"])
            an, ad, st["a_n"], st["a_d"], st["a_c"] = _wilder(tr, n, st["a_n"], st["a_d"], st["a_c"])
            out[f"atr_{n}"] = an / ad
        return out, st

    def transfer(self, pdf: pd.DataFrame) -> dict[str, float]:
        """Zero-start end values of a block past all seeds (the affine terms)."""
        spec, t = self.spec, {}
        close = _values(pdf["close"])
        big = float(1 << 53)
        for n in spec.ema:
            _, t[f"e{n}_v"], _, _ = _ema(close, n, 0.0, big, 0.0)
        if spec.macd:
            f, s, g = spec.macd
            ef, t["mf_v"], _, _ = _ema(close, f, 0.0, big, 0.0)
            es, t["ms_v"], _, _ = _ema(close, s, 0.0, big, 0.0)
            a9 = 2.0 / (g + 1)
            bf, bs = 1.0 - 2.0 / (f + 1), 1.0 - 2.0 / (s + 1)
            steps = np.arange(1, len(close) + 1, dtype="float64")
            t["sg_v"] = _last_from_zero(ef - es, a9)
            t["_sg_cf"] = _last_from_zero(bf ** steps, a9)
            t["_sg_cs"] = _last_from_zero(bs ** steps, a9)
        if spec.rsi:
            gain, loss = _gain_loss(_values(pdf["dclose"]))
            _, _, t["rg_n"], t["r_d"], _ = _wilder(gain, spec.rsi, 0.0, 0.0, big)
            _, _, t["rl_n"], _, _ = _wilder(loss, spec.rsi, 0.0, 0.0, big)
        if spec.atr:
            _, _, t["a_n"], t["a_d"], _ = _wilder(_values(pdf["true_range"]), spec.atr, 0.0, 0.0, big)
        return t

    def step(self, st: dict[str, float], t: dict[str, float], length: int) -> dict[str, float]:
        """State leaving a non-first block, from its entry state and its summary."""
        spec, new = self.spec, dict(st)
        for n in spec.ema:
            new[f"e{n}_v"] = (1.0 - 2.0 / (n + 1)) ** length * st[f"e{n}_v"] + t[f"e{n}_v"]
            new[f"e{n}_c"] = st[f"e{n}_c"] + length
        if spec.macd:
            f, s, g = spec.macd
            new["mf_v"] = (1.0 - 2.0 / (f + 1)) ** length * st["mf_v"] + t["mf_v"]
            new["ms_v"] = (1.0 - 2.0 / (s + 1)) ** length * st["ms_v"] + t["ms_v"]
            new["sg_v"] = ((1.0 - 2.0 / (g + 1)) ** length * st["sg_v"] + t["sg_v"]
                           + t["_sg_cf"] * st["mf_v"] - t["_sg_cs"] * st["ms_v"])
            for k in ("mf_c", "ms_c", "sg_c"):
                new[k] = st[k] + length
        if spec.rsi:
            m = (1.0 - 1.0 / spec.rsi) ** length
            new["rg_n"] = m * st["rg_n"] + t["rg_n"]
            new["rl_n"] = m * st["rl_n"] + t["rl_n"]
            new["r_d"] = m * st["r_d"] + t["r_d"]
            new["r_c"] = st["r_c"] + length
        if spec.atr:
            m = (1.0 - 1.0 / spec.atr) ** length
            new["a_n"] = m * st["a_n"] + t["a_n"]
            new["a_d"] = m * st["a_d"] + t["a_d"]
            new["a_c"] = st["a_c"] + length
        return new


def _zero(spec: Smoothing) -> dict[str, float]:
    return {k: 0.0 for k in spec.states}


def smooth(df: DataFrame, spec: Smoothing, block_rows: int, position: str = "position",
           keys: tuple[str, ...] = SERIES) -> DataFrame:
    """Add the recursive indicator columns of ``spec`` to blocked, halo-free rows.

    ``df`` needs ``position``, ``_block`` and the series length (from
    ``with_positions`` and ``with_blocks``), ``close``, and ``dclose`` /
    ``true_range`` when RSI / ATR are asked for. NaN results come back NULL.
    """
    if block_rows <= 2 * spec.longest_seed():
        raise ValueError("block_rows must exceed twice the longest seed")
    ship_package(df.sparkSession)
    # Both passes read these rows. Materialising them once avoids computing
    # the upstream twice (column pruning makes the two plans differ, so their
    # shuffles cannot be reused) and keeps their (series, block) partitioning.
    df = materialize(df)
    own = list(spec.own or ())
    states = list(spec.states)
    extra = ["_sg_cf", "_sg_cs"] if spec.macd else []
    in_cols = [c for c in ("close", "dclose", "true_range") if c in df.columns]

    # 1. summaries of every block that has a successor
    summary_schema = T.StructType(
        [df.schema[k] for k in keys]
        + [T.StructField(BLOCK, T.LongType()), T.StructField("_len", T.LongType())]
        + [df.schema[c] for c in own]
        + [T.StructField(f"_t_{s}", T.DoubleType()) for s in states + extra])

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(position, kind="stable")
        blk, kernel = int(pdf[BLOCK].iloc[0]), _Kernel(spec.of(pdf.iloc[0]))
        if blk == 0:
            _, t = kernel.run(pdf, _zero(spec))
            t.update({k: 0.0 for k in extra})
        else:
            t = kernel.transfer(pdf)
            t.update({s: 0.0 for s in states if s not in t})
        row = {k: pdf[k].iloc[0] for k in [*keys, *own]}
        row.update({BLOCK: blk, "_len": len(pdf)})
        row.update({f"_t_{s}": float(t[s]) for s in states + extra})
        return pd.DataFrame([row])

    has_next = (F.col(BLOCK) + 1) * F.lit(block_rows) < F.col(SERIES_ROWS)
    summaries = (df.filter(has_next).select(*keys, BLOCK, position, *in_cols, *own)
                 .groupBy(*keys, BLOCK).applyInPandas(summarise, summary_schema))

    # 2. fold per series into entry states of blocks 1..
    carry_schema = T.StructType(
        [df.schema[k] for k in keys] + [T.StructField(BLOCK, T.LongType())]
        + [T.StructField(f"_c_{s}", T.DoubleType()) for s in states])

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(BLOCK)
        st, rows, kernel = _zero(spec), [], _Kernel(spec.of(pdf.iloc[0]))
        for rec in pdf.to_dict("records"):
            t = {s: rec[f"_t_{s}"] for s in states + extra}
            if rec[BLOCK] == 0:
                st = {s: t[s] for s in states}
            else:
                st = kernel.step(st, t, int(rec["_len"]))
            row = {k: rec[k] for k in keys}
            row[BLOCK] = rec[BLOCK] + 1
            row.update({f"_c_{s}": st[s] for s in states})
            rows.append(row)
        return pd.DataFrame(rows, columns=carry_schema.fieldNames())

    carries = summaries.groupBy(*keys).applyInPandas(fold, carry_schema)

    # 3. rescan every block from its entry state
    outputs = spec.outputs()
    out_schema = T.StructType(list(df.schema.fields) + [T.StructField(c, T.DoubleType()) for c in outputs])
    base_cols = df.columns

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(position, kind="stable").reset_index(drop=True)
        first = pdf.iloc[0]
        if int(first[BLOCK]) == 0 or pd.isna(first[f"_c_{states[0]}"]):
            st = _zero(spec)
        else:
            st = {s: float(first[f"_c_{s}"]) for s in states}
        kernel = _Kernel(spec.of(first))
        out, _ = kernel.run(pdf, st)
        res = pdf[base_cols].copy()
        for c, made in zip(outputs, kernel.spec.outputs()):
            res[c] = out[made]
        return res

    joined = df.join(carries, [*keys, BLOCK], "left")
    result = joined.groupBy(*keys, BLOCK).applyInPandas(scan, out_schema)
    return result.select(*base_cols, *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in outputs])

