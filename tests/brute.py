"""Plain-Python restatements of the setup rules, used as brute-force checks."""

from __future__ import annotations

import gzip
import io
import re
import tarfile

import pyarrow.parquet as pq

WS = " \t\n\x0b\f\r"


def rows(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def parse(a: dict) -> dict | None:
    """Parsed run, or None when invalid."""
    def host(x):
        return None if x is None else x.strip(WS).lower()
    master, second = host(a["master_raw"]), host(a["second_raw"])
    workers = re.findall(r"[^ \t\n]+", (a["workers_raw"] or "").lower())
    m = re.fullmatch(r"([0-9]+)\s+([0-9]+)", (a["ports_raw"] or "").strip(WS), flags=re.ASCII)
    if not master or not second or not workers or a["template_set"] is None or not m:
        return None
    p1, p2 = int(m.group(1)), int(m.group(2))
    if not (p1 <= p2 <= 65535 and p2 - p1 >= 15):
        return None
    return {**a, "master": master, "second": second, "workers": workers, "port_first": p1, "port_last": p2}


def lines(text: str) -> list[str]:
    if text == "":
        return []
    return (text[:-1] if text.endswith("\n") else text).split("\n")


def templates(root: str) -> dict[str, dict[str, str]]:
    out: dict[str, dict[str, str]] = {}
    for r in rows(root, "conf_archives"):
        m = re.fullmatch(r"(hadoop|spark)-conf-templates-(.+)\.tar\.gz", r["archive"])
        if not m:
            continue
        try:
            raw = gzip.decompress(r["content"])
            files = {}
            with tarfile.open(fileobj=io.BytesIO(raw)) as tf:
                for info in tf:
                    if info.isreg():
                        files[info.name] = tf.extractfile(info).read().decode("utf-8")
        except Exception:
            continue
        out.setdefault(m.group(2), {}).update(files)
    return out


def render(run: dict, tpl: dict[str, str], slots: list[dict]) -> dict[str, tuple[str, int]]:
    out = {}
    for path, text in tpl.items():
        ls = lines(text)
        n = 0
        for s in sorted((s for s in slots if s["file_path"] == path), key=lambda s: s["seq"]):
            if not (1 <= s["line_no"] <= len(ls)):
                continue
            if s["binding"] == "port" and s["port_offset"] is None:
                continue  # no bound value: the slot does not apply
            value = {"master": run["master"], "second": run["second"],
                     "port": str(run["port_first"] + (s["port_offset"] or 0)),
                     "log_dir": run["home_dir"] + "/sparkConf/logs"}[s["binding"]]
            line = ls[s["line_no"] - 1]
            if s["pattern"] and s["pattern"] in line:
                ls[s["line_no"] - 1] = line.replace(s["pattern"], s["prefix"] + value, 1)
                n += 1
        body = "\n".join(ls) + ("\n" if text.endswith("\n") and ls else "")
        wl = "".join(w + "\n" for w in run["workers"])
        if path == "hadoopConf/workers":
            body = wl
        elif path == "sparkConf/workers":
            kept = lines(body)[:-5] if len(lines(body)) > 5 else []
            body = "".join(x + "\n" for x in kept) + wl
        out[path] = (body, n)
    return out


def latest_valid(root: str) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for a in rows(root, "setup_answers"):
        p = parse(a)
        if p is None:
            continue
        k = (p["answered_at"], p["run_id"])
        if p["account"] not in best or k > (best[p["account"]]["answered_at"], best[p["account"]]["run_id"]):
            best[p["account"]] = p
    return best


def configure_clusters(root: str) -> list[tuple]:
    tpls = templates(root)
    slots = {(s["template_set"], s["seq"]): s for s in rows(root, "template_slots")}.values()
    out = []
    for acc, run in latest_valid(root).items():
        tset = run["template_set"]
        for path, (text, n) in render(run, tpls.get(tset, {}),
                                      [s for s in slots if s["template_set"] == tset]).items():
            out.append((acc, path, run["run_id"], text, n))
    return out
