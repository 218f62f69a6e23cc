"""Loading rules written out plainly with the json module, to check the Spark validator against.

Slow and single-threaded on purpose: it reads each document with ``json.loads``
and walks it, so it shares no code with the column expressions it checks.
"""

import datetime
import json
import re

INT_RE = re.compile(r"^-?[0-9]+\Z")
def txt(v):
    if v is None: return None
    if isinstance(v, bool): return "true" if v else "false"
    if isinstance(v, (int, float)): return json.dumps(v)
    if isinstance(v, str): return v
    raise TypeError("wrong type")
def bad_int(v):
    if v is None: return False
    if isinstance(v, bool): return True
    if isinstance(v, (dict, list)): return True
    s = txt(v)
    if isinstance(v, float): s = repr(v)
    if not INT_RE.match(s): return True
    return not (-2**31 <= int(s) <= 2**31 - 1)
def long_(v, n):
    if v is None: return False
    return len(txt(v).rstrip(" ")) > n
def bad_date(v):
    if v is None: return False
    s = txt(v)
    if not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\Z", s): return True
    try: datetime.date(int(s[:4]), int(s[5:7]), int(s[8:10])); return False
    except ValueError: return True

def reasons(body):
    """Sorted distinct reasons a document body is rejected for; empty when it is accepted."""
    try:
        doc = json.loads(body)
    except Exception:
        return ["unparseable"]
    if not isinstance(doc, dict): return ["unparseable"]
    r = set()
    def isstrlike(v): return v is None or isinstance(v, (str, int, float)) and not isinstance(v, bool)
    info = doc.get("info"); inns = doc.get("innings")
    missing = False
    if not isinstance(info, dict) or not isinstance(inns, list): missing = True
    if isinstance(info, dict):
        oc = info.get("outcome"); teams = info.get("teams"); pl = info.get("players"); dates = info.get("dates")
        if not isinstance(oc, dict) or not isinstance(teams, list) or not isinstance(pl, dict) or not isinstance(dates, list) or len(dates) == 0:
            missing = True
    else:
        info = {}
    overs, balls, wks = [], [], []
    for i in (inns if isinstance(inns, list) else []):
        if not isinstance(i, dict) or i.get("team") is None or not isinstance(i.get("overs"), list): missing = True
        if isinstance(i, dict) and isinstance(i.get("overs"), list):
            for o in i["overs"]:
                if not isinstance(o, dict) or o.get("over") is None or not isinstance(o.get("deliveries"), list): missing = True
                if isinstance(o, dict) and isinstance(o.get("deliveries"), list):
                    overs.append(o)
                    for d in o["deliveries"]:
                        if not isinstance(d, dict): missing = True; continue
                        balls.append(d)
                        runs = d.get("runs") if isinstance(d.get("runs"), dict) else {}
                        for k in ("batter", "bowler", "non_striker"):
                            if d.get(k) is None: missing = True
                        if runs.get("batter") is None or runs.get("extras") is None: missing = True
                        for w in (d.get("wickets") or []):
                            if not isinstance(w, dict) or w.get("player_out") is None or w.get("kind") is None: missing = True
                            elif isinstance(w, dict): wks.append(w)
                elif isinstance(o, dict): overs.append(o)
    if missing: r.add("missing_field")
    oc = info.get("outcome") if isinstance(info.get("outcome"), dict) else {}
    by = oc.get("by") if isinstance(oc.get("by"), dict) else {}
    ev = info.get("event") if isinstance(info.get("event"), dict) else {}
    ints = [ev.get("match_number"), info.get("overs"), by.get("runs"), by.get("innings"), by.get("wickets")]
    ints += [o.get("over") for o in overs]
    ints += [(d.get("runs") or {}).get("batter") for d in balls] + [(d.get("runs") or {}).get("extras") for d in balls]
    ints += [v for d in balls for v in (d.get("extras") or {}).values()]
    if any(bad_int(v) for v in ints): r.add("bad_integer")
    dates = info.get("dates") if isinstance(info.get("dates"), list) else []
    if dates and bad_date(dates[0]): r.add("bad_date")
    L = [(info.get("venue"), 100), (ev.get("name"), 100), (info.get("city"), 150), (info.get("team_type"), 50),
         (info.get("gender"), 10), (info.get("match_type"), 10), (oc.get("method"), 20), (oc.get("result"), 20),
         (oc.get("winner"), 150), (oc.get("bowl_out"), 150), (oc.get("eliminator"), 150)]
    L += [(t, 150) for t in (info.get("teams") or []) if isinstance(t, str)]
    pl = info.get("players") if isinstance(info.get("players"), dict) else {}
    L += [(k, 150) for k in pl] + [(n, 150) for v in pl.values() for n in (v or [])]
    L += [(i.get("team"), 150) for i in (inns or []) if isinstance(i, dict)]
    L += [(d.get(k), 150) for d in balls for k in ("batter", "bowler", "non_striker")]
    L += [(w.get("player_out"), 150) for w in wks] + [(w.get("kind"), 150) for w in wks]
    L += [(k, 50) for d in balls for k in (d.get("extras") or {})]
    try:
        if any(long_(v, n) for v, n in L): r.add("too_long")
    except TypeError:
        r.add("missing_field")
    return sorted(r)
