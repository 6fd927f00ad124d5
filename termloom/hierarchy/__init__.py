"""Jobs that traverse the is-a hierarchy.

``links`` is always an edge list of distinct (``child_id``, ``parent_id``) pairs. The graph may have
any depth, multiple parents per concept, self-loops and cycles, and paths may include inactive ids.
"""
