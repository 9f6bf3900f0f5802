-- uses: reason_lines
SELECT token,
       CASE WHEN token IN ('sonstige', 'widerruf', 'paketstopp (rückruf)') THEN 'kundenretoure'
            WHEN token IN ('adressfehler - empfänger(in) unbekannt', 'adressfehler - straße/hausnummer',
                           'adressfehler - sonstige', 'annahme verweigert',
                           'lagerfrist überschritten /nicht abgeholt') THEN 'zustellung_gescheitert'
            WHEN token IN ('glas gebrochen', 'verpackung beschädigt', 'beschädigt') THEN 'warenschaden'
            WHEN token = 'artikel geöffnet' THEN 'warenzustand'
            ELSE 'unbekannt' END AS cause_category,
       CASE token WHEN 'glas gebrochen' THEN 'glasbruch' WHEN 'verpackung beschädigt' THEN 'verpackung'
                  WHEN 'beschädigt' THEN 'beschaedigt' WHEN 'artikel geöffnet' THEN 'geoeffnet' END AS condition_hint,
       count(*) AS occurrence_count, min(ingested_at) AS first_seen_at, max(ingested_at) AS last_seen_at
FROM reason_lines WHERE token IS NOT NULL GROUP BY token
