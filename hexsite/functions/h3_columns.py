"""H3 point indexing as Spark column expressions (JVM-side, inside whole-stage code generation).

The same projection and digit arithmetic as ``hexgrid`` written as SQL
expressions over built-in functions, staged over a few projections so every
intermediate value is computed once per row.  Lookup tables (face
constants, the face-to-base-cell table) enter the plan as array literals
built from ``hexgrid``'s tables.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from hexsite.functions import hexgrid as H

_TWO_PI = 2.0 * math.pi


# A counter-clockwise 60-degree turn maps digit d to 5d mod 7 (0 stays 0), so n turns multiply by
# 5^n mod 7; these are 5^n mod 7 for n = 0..5.
_TURN_MULTIPLIERS = [1, 5, 4, 6, 2, 3]


def _sql_array(values, kind="double") -> str:
    if kind == "double":
        return "array(" + ", ".join(f"CAST({float(v)!r} AS DOUBLE)" for v in values) + ")"
    return "array(" + ", ".join(str(int(v)) for v in values) + ")"


def add_cell_column(df: DataFrame, lat: str, lng: str, res: int, out: str) -> DataFrame:
    """Add the H3 cell (15 lower-case hex digits) of points given by SQL expressions ``lat``/``lng`` (degrees).

    NULL or out-of-range coordinates give NULL.  The arithmetic is written
    as SQL expressions; intermediate values are added a few at a time as
    lateral aliases of one projection (Spark splits them into a chain of
    projections), so each is computed once per row and the plan is built
    with a handful of calls.
    """
    p = f"__h3_{out}_"
    cols = [c for c in df.columns if c != out]
    state = {"df": df, "chunk": []}

    def flush():
        if state["chunk"]:
            state["df"] = state["df"].selectExpr("*", *state["chunk"])
            state["chunk"] = []

    def put(name: str, expr: str) -> str:
        state["chunk"].append(f"{expr} AS `{p}{name}`")
        if len(state["chunk"]) >= 24:
            flush()
        return f"`{p}{name}`"

    def pick(table: str, index: str) -> str:
        return f"element_at({table}, CAST(({index}) + 1 AS INT))"

    def pos(a: str) -> str:
        return f"pmod({a}, {_TWO_PI!r})"

    def lround(x: str) -> str:
        return f"CAST(signum({x}) * floor(abs({x}) + 0.5) AS BIGINT)"

    def turn(d: str, n: str) -> str:
        return f"CAST(pmod({d} * {pick(_sql_array(_TURN_MULTIPLIERS, 'int'), f'pmod({n}, 6)')}, 7) AS BIGINT)"

    la0, ln0 = f"CAST({lat} AS DOUBLE)", f"CAST({lng} AS DOUBLE)"
    ok = f"({la0} IS NOT NULL AND {ln0} IS NOT NULL AND abs({la0}) <= 90 AND abs({ln0}) <= 180)"
    la = put("la", f"CASE WHEN {ok} THEN radians({la0}) END")
    ln = put("ln", f"CASE WHEN {ok} THEN radians({ln0}) END")
    x = put("x", f"cos({la}) * cos({ln})")
    y = put("y", f"cos({la}) * sin({ln})")
    z = put("z", f"sin({la})")
    dists = ", ".join(f"named_struct('d', pow({x} - ({fx!r}), 2) + pow({y} - ({fy!r}), 2) + pow({z} - ({fz!r}), 2), "
                      f"'f', {f})" for f, (fx, fy, fz) in enumerate(H.FACE_XYZ.tolist()))
    best = put("best", f"CASE WHEN {la} IS NOT NULL THEN array_min(array({dists})) END")
    face = put("face", f"CAST({best}.f AS BIGINT)")
    sqd = put("sqd", f"{best}.d")
    flat = put("flat", pick(_sql_array(H.FACE_CENTER_GEO[:, 0]), face))
    flng = put("flng", pick(_sql_array(H.FACE_CENTER_GEO[:, 1]), face))
    az0 = pick(_sql_array(H.FACE_AXIS_AZ), face)
    r = put("r", f"acos(least(1.0D, greatest(-1.0D, 1.0D - {sqd} / 2.0D)))")
    az = (f"atan2(cos({la}) * sin({ln} - {flng}), "
          f"cos({flat}) * sin({la}) - sin({flat}) * cos({la}) * cos({ln} - {flng}))")
    theta = pos(f"{az0} - {pos(az)}")
    if res % 2 == 1:
        theta = pos(f"{theta} - {H.M_AP7_ROT_RADS!r}")
    theta = put("theta", theta)
    rr = put("rr", f"tan({r}) / {H.RES0_U_GNOMONIC!r} * {float(H.M_SQRT7 ** res)!r}")
    hx = put("hx", f"CASE WHEN {r} < {H.EPSILON!r} THEN 0.0D ELSE {rr} * cos({theta}) END")
    hy = put("hy", f"CASE WHEN {r} < {H.EPSILON!r} THEN 0.0D ELSE {rr} * sin({theta}) END")

    # snap to the hexagon lattice
    x2 = put("x2", f"abs({hy}) * {float(H.M_RSIN60)!r}")
    x1 = put("x1", f"abs({hx}) + {x2} / 2.0D")
    m1 = put("m1", f"CAST(floor({x1}) AS BIGINT)")
    m2 = put("m2", f"CAST(floor({x2}) AS BIGINT)")
    r1 = put("r1", f"{x1} - {m1}")
    r2 = put("r2", f"{x2} - {m2}")
    i0 = put("i0", f"""CASE WHEN {r1} < 0.5D THEN
          CASE WHEN {r1} < {1.0 / 3.0!r} THEN {m1}
               WHEN (1.0D - {r1}) <= {r2} AND {r2} < 2.0D * {r1} THEN {m1} + 1 ELSE {m1} END
        ELSE
          CASE WHEN {r1} < {2.0 / 3.0!r} THEN
                 CASE WHEN (2.0D * {r1} - 1.0D) < {r2} AND {r2} < (1.0D - {r1}) THEN {m1} ELSE {m1} + 1 END
               ELSE {m1} + 1 END END""")
    j0 = put("j0", f"""CASE WHEN {r1} < 0.5D THEN
          CASE WHEN {r1} < {1.0 / 3.0!r} THEN CASE WHEN {r2} < (1.0D + {r1}) / 2.0D THEN {m2} ELSE {m2} + 1 END
               ELSE CASE WHEN {r2} < 1.0D - {r1} THEN {m2} ELSE {m2} + 1 END END
        ELSE
          CASE WHEN {r1} < {2.0 / 3.0!r} THEN CASE WHEN {r2} < 1.0D - {r1} THEN {m2} ELSE {m2} + 1 END
               ELSE CASE WHEN {r2} < {r1} / 2.0D THEN {m2} ELSE {m2} + 1 END END END""")
    i_fold = (f"CASE WHEN pmod({j0}, 2) = 0 THEN {i0} - 2 * ({i0} - CAST(floor({j0} / 2.0D) AS BIGINT)) "
              f"ELSE {i0} - (2 * ({i0} - CAST(floor(({j0} + 1) / 2.0D) AS BIGINT)) + 1) END")
    i1 = put("i1", f"CASE WHEN {hx} < 0 THEN {i_fold} ELSE {i0} END")
    i2 = put("i2", f"CASE WHEN {hy} < 0 THEN {i1} - CAST(floor((2 * {j0} + 1) / 2.0D) AS BIGINT) ELSE {i1} END")
    j2 = put("j2", f"CASE WHEN {hy} < 0 THEN -{j0} ELSE {j0} END")
    # normalising (a shift along 1,1,1) also clears negative coordinates
    m = put("m", f"least({i2}, {j2}, CAST(0 AS BIGINT))")
    i, j, k = put("i_f", f"{i2} - {m}"), put("j_f", f"{j2} - {m}"), put("k_f", f"0 - {m}")

    # one digit per resolution, finest first
    for rr_ in range(res - 1, -1, -1):
        a, b = f"({i} - {k})", f"({j} - {k})"
        if (rr_ + 1) % 2 == 1:
            ui, uj = lround(f"(3 * {a} - {b}) / 7.0D"), lround(f"({a} + 2 * {b}) / 7.0D")
        else:
            ui, uj = lround(f"(2 * {a} + {b}) / 7.0D"), lround(f"(3 * {b} - {a}) / 7.0D")
        ui, uj = put(f"ui{rr_}", ui), put(f"uj{rr_}", uj)
        um = put(f"um{rr_}", f"least({ui}, {uj}, CAST(0 AS BIGINT))")
        ui, uj, uk = put(f"li{rr_}", f"{ui} - {um}"), put(f"lj{rr_}", f"{uj} - {um}"), put(f"lk{rr_}", f"0 - {um}")
        if (rr_ + 1) % 2 == 1:
            ci, cj, ck = f"(3 * {ui} + {uj})", f"(3 * {uj} + {uk})", f"({ui} + 3 * {uk})"
        else:
            ci, cj, ck = f"(3 * {ui} + {uk})", f"({ui} + 3 * {uj})", f"({uj} + 3 * {uk})"
        cm = put(f"cm{rr_}", f"least({ci}, {cj}, {ck})")
        di, dj, dk = f"({i} - ({ci} - {cm}))", f"({j} - ({cj} - {cm}))", f"({k} - ({ck} - {cm}))"
        dm = f"least({di}, {dj}, {dk})"
        put(f"d{rr_ + 1}", f"4 * ({di} - {dm}) + 2 * ({dj} - {dm}) + ({dk} - {dm})")
        i, j, k = ui, uj, uk

    # base cell and its rotation
    if not H._PENTAGON_ROTATIONS_READY[0]:
        H._derive_pentagon_rotations()
    idx = f"{face} * 27 + least({i}, 2) * 9 + least({j}, 2) * 3 + least({k}, 2)"
    base = put("base", f"CASE WHEN {i} <= 2 AND {j} <= 2 AND {k} <= 2 THEN "
                       f"{pick(_sql_array(H.FACE_IJK_BASE_CELL.ravel(), 'int'), idx)} END")
    rot = put("rot", f"CAST({pick(_sql_array(H.FACE_IJK_BASE_ROT.ravel(), 'int'), idx)} AS BIGINT)")
    pent = f"{base} IN ({', '.join(str(b) for b in H.PENTAGON_BASE_CELLS)})"
    digits = [f"`{p}d{r_}`" for r_ in range(1, res + 1)]
    final = digits
    if res > 0:
        # Every turn rotates all digits alike and keeps zeros in place, so the count of turns is worked
        # out on the leading digit alone: pentagons first leave the deleted k sub-sequence (clockwise on
        # their offset faces, i.e. five counter-clockwise turns), then take their turns one at a time,
        # skipping the deleted sub-sequence again whenever the leading digit lands on it.
        cw = " OR ".join(f"({base} = {bc} AND {face} = {f})"
                         for bc, faces in H.PENTAGON_CW_OFFSET_FACES.items() for f in faces) or "false"
        lead0 = put("lead", "coalesce(" + ", ".join(f"CASE WHEN {d} <> 0 THEN {d} END" for d in digits) + ", 0)")
        klead = f"({pent} AND {lead0} = 1)"
        turns = put("turns0", f"CAST(CASE WHEN {klead} AND ({cw}) THEN 5 WHEN {klead} THEN 1 "
                              f"WHEN {pent} THEN 0 ELSE {rot} END AS BIGINT)")
        for t in range(1, 6):
            go = f"({pent} AND {rot} >= {t})"
            stepped = put(f"step{t}", f"{turns} + CASE WHEN {go} THEN 1 ELSE 0 END")
            turns = put(f"turns{t}", f"{stepped} + CASE WHEN {go} AND {turn(lead0, stepped)} = 1 THEN 1 ELSE 0 END")
        final = [put(f"e{r_}", turn(d, turns)) for r_, d in enumerate(digits, start=1)]

    terms = [f"{(1 << 59) | (res << 52)}L", f"shiftleft(CAST({base} AS BIGINT), 45)"]
    for r_ in range(1, 16):
        d = final[r_ - 1] if r_ <= res else "CAST(7 AS BIGINT)"
        terms.append(f"shiftleft({d}, {(15 - r_) * 3})")
    flush()
    cell = f"CASE WHEN {base} IS NOT NULL THEN lower(hex({' + '.join(terms)})) END AS `{out}`"
    return state["df"].selectExpr(*[f"`{c}`" for c in cols], cell)
