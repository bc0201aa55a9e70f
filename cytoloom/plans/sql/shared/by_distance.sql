-- The list m.centres as (squared distance, id) from point p, nearest first.
list_sort(list_transform(m.centres, lambda c: {
    d: (p.ly6c - c.ly6c) * (p.ly6c - c.ly6c)
       + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b)
       + (p.sca1 - c.sca1) * (p.sca1 - c.sca1),
    id: c.cluster_id}))
