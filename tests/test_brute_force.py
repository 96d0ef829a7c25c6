"""Whole-table checks against brute-force Python over the collected sf0.01 rows."""

import base64
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from emberlog.plans import assets as ast
from emberlog.plans import catalogs as cat
from emberlog.plans import snapshots as snap


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def latest(root):
    best = {}
    for r in table(root, "save_snapshots"):
        if not r["exists"] or r["profiles"] is None:
            continue
        key = (r["last_modified"] is None, -(r["last_modified"] or 0), r["polled_at"])
        if r["save_id"] not in best or key < best[r["save_id"]][0]:
            best[r["save_id"]] = (key, r)
    return {s: r for s, (_, r) in best.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_progress_counts_brute_force(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    sites = [(r["id"], r["offset"], r["bit_mask"]) for r in cat.publish_site_bundle(spark, root).collect()]
    bosses = [(r["id"], r["offset"], r["bit_mask"]) for r in cat.publish_boss_bundle(spark, root).collect()]
    want = {}
    for save_id, r in latest(root).items():
        for i in range(min(len(r["profiles"]), len(r["slots"]))):
            bitmap = r["slots"][i]["event_flags"] or b""

            def done(entries):
                return len({ident for ident, off, mask in entries if off < len(bitmap) and bitmap[off] & mask})

            want[(save_id, i)] = (done(bosses), done(sites))
    got = {(r["save_id"], r["slot"]): (r["bosses"], r["sites"]) for r in snap.progress_counts(spark, root).collect()}
    assert got == want


def test_asset_data_uri_brute_force(spark, sf001):
    blobs = {r["path"]: r["content"] for r in table(sf001, "blobs")}
    got = {r["icon_id"]: r["uri"] for r in ast.asset_data_uri(spark, sf001).collect()}
    ids = {r["icon_id"] for r in cat.publish_weapon_bundle(spark, sf001).collect()} | {
        r["icon_id"] for r in cat.publish_goods_bundle(spark, sf001).collect()}
    want = {}
    for i in ids:
        data = blobs.get(f"inst00000/assets/icons/icon_{i:05d}.png")
        want[i] = "data:image/png;base64," + (base64.b64encode(data).decode() if data is not None else "")
    assert got == want


def test_fetch_worklist_brute_force(spark, sf001):
    blobs = {r["path"] for r in table(sf001, "blobs")}
    rows = []
    for name, frame in (("weapon", cat.weapon_catalog(spark, sf001)), ("goods", cat.goods_catalog(spark, sf001))):
        for r in frame.collect():
            n = r["name_zhocn"]
            if n is None or "[ERROR]" in n or "DLC dummy" in n:
                continue
            if name == "goods" and r["type"] not in (5, 16, 17, 18):
                continue
            rows.append((name, r["icon_id"], r["id"], n))
    first = defaultdict(list)
    for c, icon, ident, n in rows:
        first[(c, icon)].append((ident, n))
    want = set()
    for (c, icon), items in first.items():
        if f"inst00000/assets/icons/icon_{icon:05d}.png" in blobs:
            continue
        ident = min(i for i, _ in items)
        names = {n for i, n in items if i == ident}
        want.add((c, icon, tuple(sorted(names))))
    got = {(r["catalog"], r["icon_id"], r["name"]) for r in ast.fetch_worklist(spark, sf001).collect()}
    assert {(c, i) for c, i, _ in got} == {(c, i) for c, i, _ in want}
    for c, i, n in got:
        assert n in dict(((cc, ii), names) for cc, ii, names in want)[(c, i)]


def _message_rows(root):
    out = []
    for r in table(root, "message_entries"):
        _, lang, fname = r["path"].split("/", 2)
        stem = fname[:-5] if fname.endswith(".json") else fname
        last = stem.split("_")[-1]
        dlc = last if last.startswith("dlc") else None
        tag = stem[: -len(dlc) - 1] if dlc and stem.endswith("_" + dlc) else stem
        out.append(dict(lang=lang, tag=tag, dlc=dlc, id=r["id"], text=r["text"]))
    return out


def _walk(n, aliases, seed):
    """Independent recursive statement of the candidate rules."""
    out = []

    def walk(x):
        if not x:
            return
        out.append(x)
        if x in aliases:
            out.append(aliases[x])
            return
        if " - " in x:
            head, tail = x.split(" - ", 1)
            if tail != "Lesser Shrine":
                walk(tail)
            walk(head)
        for suf in (" Entrance", " Midway"):
            if x.endswith(suf):
                walk(x[: -len(suf)])

    if not seed:
        walk(n)
        return out
    out.append(n)
    if n in aliases:
        return out + [aliases[n]]
    for suf in ("s", " (Solo)", " (Duo)"):
        if n.endswith(suf):
            walk(n[: -len(suf)])
    return out


def _norm(s):
    return s.replace("'s ", "").replace("-", "").replace(",", "").replace(" ", "").lower()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resolve_names_brute_force(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    msgs = _message_rows(root)
    labels = [r for r in cat.split_bracket_label(spark, root).collect()]
    want = {}
    for kind, tag, col, aliases in (
        ("place", "PlaceName", "map_name", {"Lornreach Far North": "Lornreach North",
                                            "Saltmere - Meeting Hall": "Temple of Saltmere"}),
        ("entity", "NpcName", "npc_name", {"Ironhound Pack": "Ironhound Alpha"}),
    ):
        dictionary = sorted(
            {(m["dlc"] is not None, m["dlc"] or "", m["id"], m["text"]) for m in msgs
             if m["tag"] == tag and m["lang"] == "engus" and m["text"] is not None})
        for name in {r[col] for r in labels if r[col]}:
            found = None
            for cand in _walk(name, aliases, kind == "entity"):
                exact = [d for d in dictionary if d[3] == cand]
                loose = [d for d in dictionary if _norm(d[3]) == _norm(cand)]
                if exact or loose:
                    found = (exact or loose)[0][2]
                    break
            want[(kind, name)] = found
    got = {(r["kind"], r["name"]): r["text_id"] for r in cat.resolve_names(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_param_tables_brute_force(spark, data_root, folder):
    import struct

    from emberlog.plans import params as prm

    root = f"{data_root}/{folder}"
    defs = {}
    for d in table(root, "param_defs"):
        defs.setdefault(d["definition"], {})[d["position"]] = d
    resolved = {r["table_name"]: r["definition"] for r in prm.resolve_schema_name(spark, root).collect()}
    records = table(root, "param_records")
    named = defaultdict(bool)
    for r in records:
        named[(r["table_name"], r["version"])] |= bool(r["row_name"])
    fmt = {"s8": "<b", "u8": "<B", "s16": "<h", "u16": "<H", "s32": "<i", "u32": "<I", "f32": "<f"}
    want = []
    for r in records:
        d = resolved.get(r["table_name"])
        if d is None:
            continue
        fields = sorted(defs[d].values(), key=lambda f: f["position"])
        v = r["version"] or max(max(f["first_version"], f["removed_version"]) for f in fields)
        valid = [f for f in fields if f["first_version"] <= v and (f["removed_version"] == 0 or v < f["removed_version"])]
        if len(r["data"]) < sum(f["width"] for f in valid):
            continue
        off = 0
        for f in valid:
            raw = r["data"][off: off + f["width"]]
            off += f["width"]
            iv = fv = hv = None
            if f["type"] == "f32":
                fv = struct.unpack("<f", raw)[0]
            elif f["type"] in fmt:
                iv = struct.unpack(fmt[f["type"]], raw)[0]
            else:
                hv = raw.hex().upper()
            rn = r["row_name"] if named[(r["table_name"], r["version"])] else None
            want.append((r["table_name"], r["version"], r["id"], rn, f["name"], iv,
                         None if fv is None else round(fv, 6), hv))
    got = [(r["table_name"], r["version"], r["id"], r["row_name"], r["field"], r["int_value"],
            None if r["float_value"] is None else round(r["float_value"], 6), r["hex_value"])
           for r in prm.decode_param_tables(spark, root).collect()]
    from collections import Counter

    def canon(rows):
        return Counter(tuple("nan" if isinstance(x, float) and x != x else x for x in row) for row in rows)

    assert canon(got) == canon(want)


def _catalog_entries(spark, root):
    sites = [("site", r["id"], r["offset"], r["bit_mask"]) for r in cat.publish_site_bundle(spark, root).collect()]
    bosses = [("boss", r["id"], r["offset"], r["bit_mask"]) for r in cat.publish_boss_bundle(spark, root).collect()]
    return sites + bosses


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flags_set_and_matrix_brute_force(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    entries = _catalog_entries(spark, root)
    by_id = defaultdict(set)
    for k, i, off, mask in entries:
        by_id[(k, i)].add((off, mask))
    want_set, want_matrix = set(), {}
    for save_id, r in latest(root).items():
        for s in range(min(len(r["profiles"]), len(r["slots"]))):
            bitmap = r["slots"][s]["event_flags"] or b""
            for (k, i), addrs in by_id.items():
                tests = [None if off >= len(bitmap) else bool(bitmap[off] & mask) for off, mask in addrs]
                if any(tests):
                    want_set.add((save_id, s, k, i))
                if len(addrs) == 1:
                    want_matrix[(save_id, s, k, i)] = tests[0]
    got_set = {tuple(r) for r in snap.flags_set(spark, root).collect()}
    assert got_set == want_set
    got_matrix = {(r["save_id"], r["slot"], r["kind"], r["id"]): r["is_set"] for r in snap.flag_matrix(spark, root).collect()}
    assert {k for k in got_matrix} >= set(want_matrix)
    assert {k: got_matrix[k] for k in want_matrix} == want_matrix


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_selected_slot_info_brute_force(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    counts = {(r["save_id"], r["slot"]): (r["bosses"], r["sites"]) for r in snap.progress_counts(spark, root).collect()}
    want = {}
    for save_id, r in latest(root).items():
        n = min(len(r["profiles"]), len(r["slots"]))
        active = r["active_profiles"] or []
        sel = active.index(True) if True in active else 0
        if sel >= n:
            continue
        p, s = r["profiles"][sel], r["slots"][sel]
        want[save_id] = (sel, p["character_name"], p["seconds_played"], None if r["account_id"] is None else str(r["account_id"]), p["level"], s["runes"],
                         counts[(save_id, sel)][0], counts[(save_id, sel)][1], s["total_deaths_count"])
    got = {r["save_id"]: (r["slot"], r["role_name"], r["duration"], r["account_id"], r["level"], r["rune"], r["boss"],
                          r["grace"], r["death"]) for r in snap.selected_slot_info(spark, root).collect()}
    assert got == want


def test_lookup_text_and_equipment_brute_force(spark, sf001):
    texts = defaultdict(dict)
    for r in cat.text_maps(spark, sf001).collect():
        if r["field"] == "name" and r["catalog"] in ("weapon", "goods"):
            texts[(r["catalog"], r["key"])][r["lang"]] = r["text"]
    data = {"weapon": cat.publish_weapon_bundle(spark, sf001).collect(),
            "goods": cat.publish_goods_bundle(spark, sf001).collect()}
    want = {}
    for c, rows in data.items():
        for ident in {r["id"] for r in rows}:
            for lang in ("zhocn", "jpnjp", "engus"):
                t = texts[(c, ident)]
                text = t.get(lang) or t.get("engus") or str(ident)
                if c == "weapon" and ident in (110000, 4294967200):
                    text = ""
                want[(c, ident, lang)] = text
    got = {(r["catalog"], r["id"], r["lang"]): r["text"] for r in cat.lookup_text(spark, sf001).collect()}
    assert got == want

    cats = {c: {r["id"]: r for r in rows} for c, rows in data.items()}
    expected = {}
    for save_id, r in latest(sf001).items():
        for s in range(min(len(r["profiles"]), len(r["slots"]))):
            sl = r["slots"][s]

            def split(v):
                return None if v is None else (v - v % 100, v % 100)

            rows = {"right": [sl[f"right_hand_armament{i}"] for i in (1, 2, 3)] + [sl["arrows1"], sl["arrows2"]],
                    "left": [sl[f"left_hand_armament{i}"] for i in (1, 2, 3)] + [sl["bolts1"], sl["bolts2"]]}
            for row, raws in rows.items():
                for pos, raw in enumerate(raws):
                    ident, level = split(raw)
                    if ident in (110000, 4294967200):
                        expected[(save_id, s, row, pos)] = (ident, level, 0, None, "")
                    else:
                        c = cats["weapon"].get(ident)
                        expected[(save_id, s, row, pos)] = (
                            ident, level, c["icon_id"] if c else 0, str(c["type"]) if c else None,
                            want.get(("weapon", ident, "engus"), str(ident)))
            kept = [x for x in (sl["spell_ids"] or []) if x != 4294967295]
            for pos, ident in enumerate(kept):
                c = cats["goods"].get(ident)
                expected[(save_id, s, "spells", pos)] = (
                    ident, None, c["icon_id"] if c else 0, c["type"] if c else None,
                    want.get(("goods", ident, "engus"), str(ident)))
    got_eq = {(r["save_id"], r["slot"], r["row"], r["position"]): (r["id"], r["level"], r["icon_id"], r["type"], r["name"])
              for r in snap.equipment_report(spark, sf001).collect()}
    assert got_eq == expected


def _entries_by_key(root):
    """(tag, dlc, id) -> lang -> [(position, text)] from the raw message entries."""
    out = defaultdict(lambda: defaultdict(list))
    for r in table(root, "message_entries"):
        _, lang, fname = r["path"].split("/", 2)
        stem = fname[:-5]
        last = stem.split("_")[-1]
        dlc = last if last.startswith("dlc") else None
        tag = stem[: -len(dlc) - 1] if dlc and stem.endswith("_" + dlc) else stem
        out[(tag, dlc, r["id"])][lang].append((r["position"], r["text"]))
    return out


def _combos(entries, tag, ident):
    """Message-table rows for one id of a tag: per part, the cross product of each language's entries."""
    import itertools

    langs = ("zhocn", "jpnjp", "engus")
    rows = []
    for (t, dlc, i), by_lang in entries.items():
        if t != tag or i != ident:
            continue
        lists = [by_lang.get(lang) or [(None, None)] for lang in langs]
        for combo in itertools.product(*lists):
            rows.append((dlc, dict(zip(langs, combo))))
    return rows or [(None, {lang: (None, None) for lang in langs})]


def _last_text(rows):
    """rows: (id, dlc, position, text); the text of the greatest (id, part, position)."""
    def key(r):
        ident, dlc, pos, _ = r
        return (ident, dlc is not None, dlc or "", -1 if pos is None else pos)

    return max(rows, key=key)[3]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_maps_items_brute_force(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    entries = _entries_by_key(root)
    want = {}
    for catalog, param, tag in (("weapon", "WeaponParam", "WeaponName"), ("goods", "GoodsParam", "GoodsName")):
        per_key = defaultdict(list)
        for it in table(root, "item_params"):
            if it["param"] != param:
                continue
            if catalog == "goods" and not (0 <= it["type_code"] <= 18):
                continue
            for dlc, texts in _combos(entries, tag, it["id"]):
                en = texts["engus"][1]
                if en is None or en in ("DLC dummy", "[ERROR]"):
                    continue
                for lang, (pos, text) in texts.items():
                    per_key[(lang, it["id"])].append((it["id"], dlc, pos, text))
        for (lang, ident), rows in per_key.items():
            want[(catalog, lang, "name", ident)] = _last_text(rows)
    got = {(r["catalog"], r["lang"], r["field"], r["key"]): r["text"] for r in cat.text_maps(spark, root).collect()
           if r["catalog"] in ("weapon", "goods")}
    assert got == want


def _resolved(root, msgs, names):
    """(kind, name) -> text id by the independent walk and first-match rule."""
    out = {}
    for kind, tag, aliases in (
        ("place", "PlaceName", {"Lornreach Far North": "Lornreach North", "Saltmere - Meeting Hall": "Temple of Saltmere"}),
        ("entity", "NpcName", {"Ironhound Pack": "Ironhound Alpha"}),
    ):
        dictionary = sorted({(m["dlc"] is not None, m["dlc"] or "", m["id"], m["text"]) for m in msgs
                             if m["tag"] == tag and m["lang"] == "engus" and m["text"] is not None})
        for name in names[kind]:
            for cand in _walk(name, aliases, kind == "entity"):
                hits = [d for d in dictionary if d[3] == cand] or [d for d in dictionary if _norm(d[3]) == _norm(cand)]
                if hits:
                    out[(kind, name)] = hits[0][2]
                    break
    return out


def _texts(msgs, tag, ident):
    """Message-table rows (text per language) of one id of a tag, all parts, cross product per part."""
    import itertools

    if ident is None:
        return [{"zhocn": None, "jpnjp": None, "engus": None}]
    parts = defaultdict(lambda: defaultdict(list))
    for m in msgs:
        if m["tag"] == tag and m["id"] == ident:
            parts[m["dlc"]][m["lang"]].append(m["text"])
    rows = []
    for by_lang in parts.values():
        langs = ("zhocn", "jpnjp", "engus")
        for combo in itertools.product(*[by_lang.get(lang) or [None] for lang in langs]):
            rows.append(dict(zip(langs, combo)))
    return rows or [{"zhocn": None, "jpnjp": None, "engus": None}]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_boss_catalog_and_bundle_brute_force(spark, data_root, folder):
    from collections import Counter

    root = f"{data_root}/{folder}"
    msgs = _message_rows(root)
    best = {}
    for r in cat.scan_name_list(spark, root).collect():
        if r["list_name"] == "BossAreaParam":
            if r["id"] not in best or r["line_no"] < best[r["id"]][0]:
                best[r["id"]] = (r["line_no"], r["name"])
    bosses = [p for p in table(root, "place_params") if p["param"] == "BossAreaParam"]
    labels = []
    for b in bosses:
        label = best.get(b["id"], (None, None))[1]
        if label is None:
            labels.append((None, None))
            continue
        pieces = (label[1:] if label.startswith("[") else label).split("] ")
        labels.append((pieces[0], pieces[1] if len(pieces) > 1 else None))
    names = {"place": {m for m, _ in labels if m}, "entity": {n for _, n in labels if n}}
    ids = _resolved(root, msgs, names)
    want = Counter()
    for b, (m, n) in zip(bosses, labels):
        map_tid, npc_tid = ids.get(("place", m)), ids.get(("entity", n))
        grid = None
        if None not in (b["area_no"], b["grid_x_no"], b["grid_z_no"]):
            grid = "_".join(str(v).rjust(2, "0") for v in (b["area_no"], b["grid_x_no"], b["grid_z_no"]))
        for nt in _texts(msgs, "NpcName", npc_tid):
            for mt in _texts(msgs, "PlaceName", map_tid):
                want[(b["id"], b["eventflag_id"], grid, b["pos_x"], b["pos_y"], b["pos_z"], map_tid, npc_tid,
                      nt["zhocn"], nt["jpnjp"], nt["engus"] if nt["engus"] is not None else n,
                      mt["zhocn"], mt["jpnjp"], mt["engus"])] += 1
    got = Counter(tuple(r) for r in cat.boss_catalog(spark, root).collect())
    assert got == want

    blocks = {r["from_block"]: r["to_block"] for r in table(root, "block_map")}
    per_flag = {}
    for row in want:
        ident, flag, name_en, map_tid = row[0], row[1], row[10], row[6]
        if flag is None or name_en is None or flag // 1000 not in blocks:
            continue
        idx = flag - 1000 * (flag // 1000)
        data = (ident, map_tid, flag, flag // 1000, blocks[flag // 1000] * 125 + idx // 8, 1 << (7 - idx % 8))
        if flag not in per_flag or ident < per_flag[flag][0]:
            per_flag[flag] = data
    got_bundle = {r["eventflag_id"]: tuple(r) for r in cat.publish_boss_bundle(spark, root).collect()}
    assert got_bundle == per_flag


def test_progress_report_brute_force(spark, sf001):
    counts = {(r["save_id"], r["slot"]): (r["bosses"], r["sites"]) for r in snap.progress_counts(spark, sf001).collect()}
    want = {}
    for save_id, r in latest(sf001).items():
        active = r["active_profiles"] or []
        for i in range(min(len(r["profiles"]), len(r["slots"]))):
            p, s = r["profiles"][i], r["slots"][i]
            want[(save_id, i)] = (r["last_modified"], p["character_name"], p["level"], p["seconds_played"],
                                  s["total_deaths_count"], active[i] if i < len(active) and active[i] is not None else False,
                                  *counts[(save_id, i)])
    got = {(r["save_id"], r["slot"]): tuple(r)[2:] for r in snap.progress_report(spark, sf001).collect()}
    assert got == want


def test_progress_details_brute_force(spark, sf001):
    matrix = {(r["save_id"], r["slot"], r["kind"], r["id"]): r["is_set"] for r in snap.flag_matrix(spark, sf001).collect()}
    texts = {(r["catalog"], r["field"], r["key"]): r["text"] for r in cat.text_maps(spark, sf001).collect()
             if r["lang"] == "engus"}
    map_key = {}
    for r in cat.publish_site_bundle(spark, sf001).collect():
        map_key[("site", r["id"])] = min(map_key.get(("site", r["id"]), r["map_id"]), r["map_id"])
    for r in cat.publish_boss_bundle(spark, sf001).collect():
        if r["map_text_id"] is not None:
            map_key[("boss", r["id"])] = min(map_key.get(("boss", r["id"]), r["map_text_id"]), r["map_text_id"])
    want = {}
    for (save, slot, kind, ident), state in matrix.items():
        name = texts.get((kind, "name", ident)) or str(ident)
        mk = map_key.get((kind, ident))
        want[(save, slot, kind, ident)] = (state, name, texts.get((kind, "map_name", mk)) if mk is not None else None)
    got = {(r["save_id"], r["slot"], r["kind"], r["id"]): (r["is_set"], r["name"], r["map_name"])
           for r in snap.progress_details(spark, sf001).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_maps_sites_brute_force(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    entries = _entries_by_key(root)
    params = table(root, "place_params")
    blocks = {r["from_block"] for r in table(root, "block_map")}
    cats = [p for p in params if p["param"] == "SiteCategoryParam"]
    per_key = defaultdict(list)
    for s in (p for p in params if p["param"] == "SiteParam"):
        flag = s["eventflag_id"]
        if flag is None or flag // 1000 not in blocks or s["sub_category_id"] is None or s["sub_category_id"] <= 0:
            continue
        map_text_ids = [c["text_id"] for c in cats if c["id"] == s["sub_category_id"]] or [None]
        for mt in map_text_ids:
            empty = [(None, {x: (None, None) for x in ("zhocn", "jpnjp", "engus")})]
            names = _combos(entries, "PlaceName", s["text_id"]) if s["text_id"] is not None else empty
            areas = _combos(entries, "MenuText", mt) if mt is not None else empty
            for ndlc, ntexts in names:
                for adlc, atexts in areas:
                    for lang in ("zhocn", "jpnjp", "engus"):
                        pos, text = ntexts[lang]
                        per_key[("name", lang, s["id"])].append((s["id"], ndlc, pos, text))
                        pos, text = atexts[lang]
                        per_key[("map_name", lang, s["sub_category_id"])].append((s["id"], adlc, pos, text))
    want = {("site", lang, field, key): _last_text(rows) for (field, lang, key), rows in per_key.items()}
    got = {(r["catalog"], r["lang"], r["field"], r["key"]): r["text"] for r in cat.text_maps(spark, root).collect()
           if r["catalog"] == "site"}
    assert got == want


def test_key_audits_brute_force(spark, sf001):
    rows = {"site": (cat.publish_site_bundle(spark, sf001).collect(), "eventflag_id"),
            "boss": (cat.publish_boss_bundle(spark, sf001).collect(), "eventflag_id"),
            "weapon": (cat.publish_weapon_bundle(spark, sf001).collect(), "id"),
            "goods": (cat.publish_goods_bundle(spark, sf001).collect(), "id")}
    from collections import Counter

    want_audit, want_coll = {}, Counter()
    for name, (data, key) in rows.items():
        counts = Counter(r[key] for r in data)
        want_audit[name] = (len(data), len(counts), len(data) == len(counts))
        for r in data:
            if counts[r[key]] > 1:
                want_coll[(name, r[key], counts[r[key]], r["id"])] += 1
    got_audit = {r["catalog"]: (r["rows"], r["distinct_keys"], r["ok"]) for r in cat.key_uniqueness_audit(spark, sf001).collect()}
    assert got_audit == want_audit
    assert Counter(tuple(r) for r in cat.key_collisions(spark, sf001).collect()) == want_coll


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unresolved_names_brute_force(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    msgs = _message_rows(root)
    best = {}
    for r in cat.scan_name_list(spark, root).collect():
        if r["list_name"] == "BossAreaParam" and (r["id"] not in best or r["line_no"] < best[r["id"]][0]):
            best[r["id"]] = (r["line_no"], r["name"])
    labels = []
    for b in (p for p in table(root, "place_params") if p["param"] == "BossAreaParam"):
        label = best.get(b["id"], (None, None))[1]
        if label is not None:
            pieces = (label[1:] if label.startswith("[") else label).split("] ")
            labels.append((pieces[0], pieces[1] if len(pieces) > 1 else None))
    ids = _resolved(root, msgs, {"place": {m for m, _ in labels if m}, "entity": {n for _, n in labels if n}})
    want = {("place", m, n) for m, n in labels if m and ("place", m) not in ids}
    want |= {("entity", None, n) for _, n in labels if n and ("entity", n) not in ids}
    got = {tuple(r) for r in cat.unresolved_names(spark, root).collect()}
    assert got == want


def test_container_listing_brute_force(spark, sf001):
    import gzip
    import io
    import zipfile

    want = set()
    for b in table(sf001, "blobs"):
        data = b["content"]
        try:
            if data[:2] == b"\x1f\x8b":
                data = gzip.decompress(data)
            if data[:4] != b"PK\x03\x04":
                continue
            with zipfile.ZipFile(io.BytesIO(data)) as zf:
                infos = zf.infolist()
                for i, info in enumerate(infos):
                    want.add((b["path"], i, info.filename.split("\\")[-1], info.file_size,
                              {0: "stored", 8: "deflated"}[info.compress_type], str(info.flag_bits), info.filename))
        except Exception:
            continue
    from emberlog.plans import archives as arc

    got = {tuple(r) for r in arc.container_listing(spark, sf001).collect()}
    assert got == want


def _sniff(data):
    """Signature rules restated for the test, in order."""
    if not data:
        return None
    if data[:2] == b"\x1f\x8b":
        return "GZ"
    if data[:4] == b"PK\x03\x04":
        return "ZIP"
    head = "".join(chr(b) for b in data[:4] if b < 128)
    tags = ["AISD", "BDF3", "BDF4", "BHF3", "BHF4", "BND3", "BND4", "DDS ", "DLSE", "\x00BRD", "DRB\x00", "EDF\x00",
            "ELD\x00", "ENFL", "FSSL", "EVD\x00", "DFPN", "TAE ", "TPF\x00", "#BOM"]
    if head in tags:
        return {"\x00BRD": "DRB", "#BOM": "TXT"}.get(head, head.replace(" ", "").replace("\x00", ""))
    if head[:3] in ("FEV", "FSB", "GFX"):
        return head[:3]
    for off, magic, label in ((0, b"FLVER\x00", "FLVER"), (1, b"Lua", "LUA"), (12, b"ITLIMITER_INFO", "ITL"),
                              (44, b"MTD ", "MTD"), (1, b"PNG", "PNG"), (40, b"SIB ", "SIB"), (0, b"<?xml", "XML")):
        if data[off:off + len(magic)] == magic:
            return label
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sniff_format_brute_force(spark, data_root, folder):
    from emberlog.plans import archives as arc

    root = f"{data_root}/{folder}"
    want = {}
    for b in table(root, "blobs"):
        name = b["path"].rsplit("/", 1)[-1]
        ext = name.rsplit(".", 1)[-1].upper() if "." in name else ""
        ext = "ENFL" if ext == "ENTRYFILELIST" else ext
        data_fmt = _sniff(b["content"])
        want[b["path"]] = (data_fmt, ext, data_fmt or ext)
    got = {r["path"]: (r["fmt_data"], r["fmt_path"], r["fmt"]) for r in arc.sniff_format(spark, root).collect()}
    assert got == want


def _expand_all(root):
    """Lineage edges restated recursively for the test."""
    import gzip
    import hashlib
    import io
    import re as _re
    import zipfile

    def h(t):
        return hashlib.sha256(t.encode()).hexdigest()

    def dst_of(container, name):
        folder = container.rsplit("/", 1)[0]
        if name.startswith("N:\\PRJ\\game\\root\\"):
            d = container.split("/", 1)[0] + "/" + name[len("N:\\PRJ\\game\\root\\"):]
        elif name.startswith("N:"):
            d = folder + "/" + name.split("\\")[-1]
        else:
            d = folder + "/" + name
        d = _re.sub("/+", "/", d.replace("\\", "/"))
        return "/".join(x for x in d.split("/") if x != ".").lower()

    edges = []

    def visit(path, hsh, parent, data, out):
        kind = _sniff(data)
        if kind == "GZ":
            inner = gzip.decompress(data)
            if _sniff(inner) in ("GZ", "ZIP"):
                return visit(path, hsh, parent, inner, out)
            name = path.rsplit("/", 1)
            stem = name[-1].rsplit(".", 1)[0] if "." in name[-1] else name[-1]
            dst = (name[0] + "/" + stem) if len(name) == 2 else stem
            out.append((parent, path, hsh, dst, h(hsh + "::" + dst), None, None, "GZ", _sniff(inner)))
        elif kind == "ZIP":
            with zipfile.ZipFile(io.BytesIO(data)) as zf:
                members = [(i.filename, zf.read(i)) for i in zf.infolist()]
            for name, body in members:
                dst = dst_of(path, name)
                dh = h(hsh + "::" + dst)
                out.append((parent, path, hsh, dst, dh, name, len(body), "ZIP", _sniff(body)))
                if _sniff(body) in ("GZ", "ZIP"):
                    visit(dst, dh, hsh, body, out)

    for b in table(root, "blobs"):
        if _sniff(b["content"]) not in ("GZ", "ZIP"):
            continue
        out = []
        try:
            visit(b["path"].lower(), h(b["path"].lower()), None, b["content"], out)
        except Exception:
            continue
        edges.extend(out)
    return edges


def test_expansion_and_format_counts_brute_force(spark, sf001):
    from collections import Counter

    from emberlog.plans import archives as arc

    want = _expand_all(sf001)
    got = [tuple(r) for r in arc.expand_containers(spark, sf001).collect()]
    assert Counter(got) == Counter(want)

    def eff(fmt, dst):
        return fmt if fmt else dst.rsplit(".", 1)[-1]

    hist = Counter(eff(e[8], e[3]) for e in want)
    assert {r["fmt"]: r["edges"] for r in arc.format_histogram(spark, sf001).collect()} == dict(hist)
    folders = Counter(e[1].split("/")[1] for e in want if eff(e[8], e[3]).lower() == "flver")
    assert {r["src_folder"]: r["edges"] for r in arc.format_by_folder(spark, sf001).collect()} == dict(folders)
    dsts = {e[4] for e in want}
    nested = [e for e in want if e[0] is not None]
    check = arc.lineage_integrity(spark, sf001).collect()[0]
    assert tuple(check) == (len(want), len(nested), sum(1 for e in nested if e[2] not in dsts),
                            len({e[2] for e in want if e[0] is None}))


def test_list_prefix_and_rollup_brute_force(spark, sf001):
    from collections import Counter

    from emberlog.plans import archives as arc

    manifest = [r for r in arc.pack_manifest(spark, sf001).collect()
                if r["pack"].startswith("inst00000/") and r["path"] is not None and r["on_disk_size"] is not None]
    listed = []
    for r in manifest:
        if r["path"].startswith("/map/"):
            rest = r["path"][1:].split("/")[1:]
            listed.append((r["path"], tuple(rest), rest[0] if rest else None, len(rest) == 1))
    got = arc.list_prefix(spark, sf001).collect()
    assert Counter((r["path"], tuple(r["remain_segments"]), r["next_segment"], r["is_file"]) for r in got) == Counter(listed)
    ordered = sorted(got, key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == list(range(1, len(got) + 1))
    assert [(r["is_file"], r["path"]) for r in ordered] == sorted((r["is_file"], r["path"]) for r in got)

    groups = defaultdict(list)
    for r in manifest:
        rest = r["path"][1:].split("/")
        groups[rest[0]].append((len(rest) == 1, r["path"]))
    want = {k: (len(v), sum(1 for f, _ in v if f), max(v)[1]) for k, v in groups.items()}
    roll = {r["next_segment"]: (r["count"], r["file_count"], r["path"]) for r in arc.directory_rollup(spark, sf001).collect()}
    assert roll == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_cells_brute_force(spark, data_root, folder):
    from collections import Counter

    root = f"{data_root}/{folder}"
    want = Counter()
    for name in ("place_params", "item_params"):
        for r in table(root, name):
            for col, v in r.items():
                if col == "param" or v is None:
                    continue
                text = repr(float(v)) if isinstance(v, float) else str(v)
                if text == "1000":
                    want[(name, r["param"], r["id"], col)] += 1
    got = Counter(tuple(r) for r in cat.search_cells(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_boss_clear_rates_brute_force(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    bosses = [(r["id"], r["offset"], r["bit_mask"]) for r in cat.publish_boss_bundle(spark, root).collect()]
    slots = []
    for r in latest(root).values():
        for i in range(min(len(r["profiles"]), len(r["slots"]))):
            if (r["profiles"][i]["level"] or 0) > 0:
                slots.append(r["slots"][i]["event_flags"] or b"")
    want = {}
    for ident in {b[0] for b in bosses}:
        addrs = [(o, m) for i, o, m in bosses if i == ident]
        cleared = sum(1 for bm in slots if any(o < len(bm) and bm[o] & m for o, m in addrs))
        want[ident] = (len(slots), cleared, cleared / len(slots) if slots else None)
    got = {r["id"]: (r["slots"], r["cleared"], r["share"]) for r in snap.boss_clear_rates(spark, root).collect()}
    assert got == want
