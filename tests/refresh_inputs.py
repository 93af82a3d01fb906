"""Small wiki tables, index pages and dumps for refresh scenarios."""

from __future__ import annotations

import datetime as dt

WIKI = "plainwiki"
LAYOUTS = {
    "page": [("page_id", "int"), ("page_namespace", "int"), ("page_title", "varbinary(255)"),
             ("page_is_redirect", "tinyint"), ("page_touched", "binary(14)"), ("page_latest", "int"),
             ("page_len", "int")],
    "pagelinks": [("pl_from", "int"), ("pl_namespace", "int"), ("pl_title", "varbinary(255)"),
                  ("pl_from_namespace", "int")],
    "category": [("cat_id", "int"), ("cat_title", "varbinary(255)"), ("cat_pages", "int"),
                 ("cat_subcats", "int"), ("cat_files", "int")],
    "categorylinks": [("cl_from", "int"), ("cl_to", "varbinary(255)"), ("cl_sortkey", "varbinary(230)"),
                      ("cl_timestamp", "timestamp"), ("cl_sortkey_prefix", "varbinary(255)"),
                      ("cl_collation", "varbinary(32)"), ("cl_type", "enum('page','subcat','file')")],
}


def listing_html(dates: dict[str, dt.date]) -> str:
    lines = ['<html><pre><a href="../">../</a>']
    for table, day in dates.items():
        name = f"{WIKI}-latest-{table}.sql.gz"
        lines.append(f'<a href="{name}">{name}</a>   {day:%d-%b-%Y} 01:00   100')
    lines.append("</pre></html>")
    return "\n".join(lines)
