-- Visits by number of live campaigns, and unreachable campaigns, per channel.
WITH v AS (SELECT DISTINCT ON (visit_key) visit_key, channel, CAST(timestamp AS DATE) AS day FROM visits),
m AS (SELECT v.visit_key, v.channel, COALESCE(ch.is_paid, FALSE) AS paid,
             (SELECT COUNT(*) FROM campaigns c WHERE ch.is_paid AND c.channel = v.channel AND c.start_date <= v.day AND v.day <= c.end_date) AS n_live
      FROM v LEFT JOIN channels ch USING (channel)),
g AS (SELECT channel, COUNT(*) AS visits, COUNT(*) FILTER (WHERE paid) AS paid_visits, COUNT(*) FILTER (WHERE n_live >= 1) AS attributable,
             COUNT(*) FILTER (WHERE n_live >= 2) AS contested, COUNT(*) FILTER (WHERE paid AND n_live = 0) AS unmatched_paid FROM m GROUP BY 1),
idle AS (SELECT c.channel, COUNT(*) AS idle_campaigns FROM campaigns c JOIN channels ch ON ch.channel = c.channel AND ch.is_paid
         WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.channel = c.channel AND c.start_date <= v.day AND v.day <= c.end_date) GROUP BY 1)
SELECT ch.channel, CAST(COALESCE(g.visits, 0) AS BIGINT) AS visits, CAST(COALESCE(g.paid_visits, 0) AS BIGINT) AS paid_visits,
       CAST(COALESCE(g.attributable, 0) AS BIGINT) AS attributable, CAST(COALESCE(g.contested, 0) AS BIGINT) AS contested,
       CAST(COALESCE(g.unmatched_paid, 0) AS BIGINT) AS unmatched_paid, CAST(COALESCE(idle.idle_campaigns, 0) AS BIGINT) AS idle_campaigns
FROM channels ch LEFT JOIN g USING (channel) LEFT JOIN idle USING (channel)
