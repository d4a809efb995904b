"""Small dense solves on per-group moments (NumPy, run inside Spark tasks on aggregated rows).

The input of a solve is a list of *cells*: for each cell (a group, or a group and one level of a
factor) its row count n, the means of the numeric columns and their co-moment matrix
M = n * population covariance. Cells combine with the parallel-axis rule, so a fit never touches
input rows: Spark computes the cells with ``count``, ``avg`` and ``covar_pop``.

A design is the intercept, numeric terms, dummies of a factor's levels other than the group's
smallest, and numeric-by-dummy interactions. Every design column is linear in (1, x) within a
cell, which lets the centred Gram matrix be assembled cell by cell without raw second moments.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

RANK_TOL = 1e-12


@dataclass
class Design:
    """Which numeric columns (by position among the cell's columns) form the design."""

    columns: list[str]
    y: str
    terms: list[str]
    factor: str | None = None
    interactions: list[str] = field(default_factory=list)
    term_names: dict[str, str] = field(default_factory=dict)

    def name(self, col: str) -> str:
        return self.term_names.get(col, col)


def unpack_comoments(com, q: int) -> np.ndarray:
    """Rebuild the symmetric q x q co-moment matrix from its upper triangle (row-major)."""
    out = np.zeros((q, q))
    iu = np.triu_indices(q)
    out[iu] = np.asarray(com, dtype=float)
    out = out + out.T - np.diag(np.diag(out))
    return out


@dataclass
class Cell:
    level: object
    n: float
    mean: np.ndarray
    M: np.ndarray


def combine(cells: list[Cell]) -> Cell:
    """Merge cells into one (parallel-axis rule)."""
    n = sum(c.n for c in cells)
    mean = sum(c.n * c.mean for c in cells) / n
    M = sum(c.M + c.n * np.outer(c.mean - mean, c.mean - mean) for c in cells)
    return Cell(None, n, mean, M)


@dataclass
class Fit:
    n: int
    rank: int
    terms: list[str]
    coef: np.ndarray
    a_unscaled: np.ndarray  # pinv(X'X) in raw units, intercept first
    rss: float
    tss: float
    zbar: np.ndarray
    cinv: np.ndarray  # pinv of the centred Gram of the non-intercept design columns
    cond: float
    full_rank: bool
    ybar: float


def _design_rows(design: Design, idx: dict[str, int], levels: list, level, q: int) -> np.ndarray:
    """Rows P (one per design column, then y) mapping (1, x) of a cell at ``level`` to values."""
    rows = []
    for t in design.terms:
        r = np.zeros(1 + q)
        r[1 + idx[t]] = 1.0
        rows.append(r)
    for lv in levels:
        r = np.zeros(1 + q)
        r[0] = 1.0 if lv == level else 0.0
        rows.append(r)
    for t in design.interactions:
        for lv in levels:
            r = np.zeros(1 + q)
            if lv == level:
                r[1 + idx[t]] = 1.0
            rows.append(r)
    r = np.zeros(1 + q)
    r[1 + idx[design.y]] = 1.0
    rows.append(r)
    return np.array(rows)


def design_terms(design: Design, levels: list) -> list[str]:
    names = [design.name(t) for t in design.terms]
    names += [f"{design.factor}={lv}" for lv in levels]
    names += [f"{design.name(t)}:{design.factor}={lv}" for t in design.interactions for lv in levels]
    return names


def centred_gram(design: Design, cells: list[Cell]):
    """Centred Gram of (design columns, y), the design column means, n and the non-base levels."""
    q = len(design.columns)
    idx = {c: i for i, c in enumerate(design.columns)}
    present = sorted({c.level for c in cells}) if design.factor else [None]
    levels = present[1:] if design.factor else []
    n = sum(c.n for c in cells)
    g = sum(c.n * c.mean for c in cells) / n
    P = {id(c): _design_rows(design, idx, levels, c.level, q) for c in cells}
    zbar = sum(P[id(c)] @ np.concatenate([[c.n], c.n * c.mean]) for c in cells) / n
    G = np.zeros((len(zbar), len(zbar)))
    for c in cells:
        Pc = P[id(c)].copy()
        Pc[:, 0] = Pc[:, 0] + Pc[:, 1:] @ g - zbar
        d = c.mean - g
        K = np.empty((1 + q, 1 + q))
        K[0, 0] = c.n
        K[0, 1:] = K[1:, 0] = c.n * d
        K[1:, 1:] = c.M + c.n * np.outer(d, d)
        G += Pc @ K @ Pc.T
    return G, zbar, n, levels


def solve(design: Design, cells: list[Cell], rank_tol: float = RANK_TOL) -> Fit:
    """Least squares with an intercept; the minimum-norm solution when the design is deficient."""
    G, zbar_all, n, levels = centred_gram(design, cells)
    p = G.shape[0] - 1
    C, c, syy = G[:p, :p], G[:p, p], G[p, p]
    zbar, ybar = zbar_all[:p], zbar_all[p]
    terms = ["intercept"] + design_terms(design, levels)
    D = np.sqrt(np.clip(np.diag(C), 0.0, None))
    live = D > 0
    Ds = np.where(live, D, 1.0)
    Cs = C / np.outer(Ds, Ds)
    Cs[~live, :] = 0.0
    Cs[:, ~live] = 0.0
    lam, V = np.linalg.eigh(Cs) if p else (np.zeros(0), np.zeros((0, 0)))
    lam_max = lam.max() if p and lam.size else 0.0
    keep = lam > lam_max * rank_tol if p else np.zeros(0, dtype=bool)
    rank_c = int(keep.sum())
    Cs_pinv = (V[:, keep] / lam[keep]) @ V[:, keep].T if p else np.zeros((0, 0))
    Cinv = Cs_pinv / np.outer(Ds, Ds)
    beta = Cinv @ c if p else np.zeros(0)
    full = rank_c == p
    rss = float(max(syy - c @ beta, 0.0)) if p else float(syy)
    alpha = ybar - zbar @ beta
    coef = np.concatenate([[alpha], beta])
    if full:
        A = np.empty((p + 1, p + 1))
        A[0, 0] = 1.0 / n + zbar @ Cinv @ zbar
        A[0, 1:] = A[1:, 0] = -Cinv @ zbar
        A[1:, 1:] = Cinv
    else:
        # Null space of the raw design (intercept first): b in null(C), a = -zbar'b.
        null_b = [V[:, j] / Ds for j in range(p) if not keep[j]]
        basis = np.array([np.concatenate([[-zbar @ b], b]) for b in null_b]).T
        Q, _ = np.linalg.qr(basis)
        proj = np.eye(p + 1) - Q @ Q.T
        coef = proj @ coef
        XtX = np.empty((p + 1, p + 1))
        XtX[0, 0] = n
        XtX[0, 1:] = XtX[1:, 0] = n * zbar
        XtX[1:, 1:] = C + n * np.outer(zbar, zbar)
        R = np.linalg.qr(np.hstack([Q, np.eye(p + 1)]))[0][:, Q.shape[1]: p + 1]
        # The Gram matrix restricted to the row space; its raw units can be badly scaled, so a
        # pseudo-inverse guards against a direction that is numerically null there too.
        A = R @ np.linalg.pinv(R.T @ XtX @ R, hermitian=True) @ R.T
    raw = np.empty((p + 1, p + 1))
    raw[0, 0] = n
    raw[0, 1:] = raw[1:, 0] = n * zbar
    raw[1:, 1:] = C + n * np.outer(zbar, zbar)
    ev = np.linalg.eigvalsh(raw)
    cond = float(np.sqrt(ev.max() / ev.min())) if ev.min() > 0 else float("inf")
    return Fit(int(n), rank_c + 1, terms, coef, A, rss, float(syy), zbar, Cinv, cond, full, float(ybar))


def uncentred_vif(mean: np.ndarray, M: np.ndarray, n: float) -> np.ndarray | None:
    """VIF without an intercept: G[j,j] * inv(G)[j,j] with G = X'X of the raw features."""
    G = M + n * np.outer(mean, mean)
    try:
        if np.linalg.matrix_rank(G / np.sqrt(np.outer(np.diag(G), np.diag(G)))) < G.shape[0]:
            return None
        inv = np.linalg.inv(G)
    except (np.linalg.LinAlgError, FloatingPointError):
        return None
    return np.diag(G) * np.diag(inv)
