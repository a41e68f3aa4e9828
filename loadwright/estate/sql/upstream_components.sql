WITH RECURSIVE links AS (
    SELECT DISTINCT l.*
    FROM (SELECT flow_id, component_no, unnest(upstream_nos) AS upstream_no FROM flow_components) l
    JOIN flow_components c ON c.flow_id = l.flow_id AND c.component_no = l.upstream_no
), reach(flow_id, component_no, upstream_no, hops)
USING KEY (flow_id, component_no, upstream_no) AS (
    SELECT *, 1 FROM links
    UNION ALL
    SELECT DISTINCT r.flow_id, r.component_no, l.upstream_no, r.hops + 1
    FROM reach r
    JOIN links l ON l.flow_id = r.flow_id AND l.component_no = r.upstream_no
    ANTI JOIN recurring.reach k ON k.flow_id = r.flow_id
        AND k.component_no = r.component_no AND k.upstream_no = l.upstream_no
)
SELECT * FROM reach WHERE component_no <> upstream_no
