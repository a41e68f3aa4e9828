"""Graph algorithms over edge tables (`src` to `dst`), with no depth limit.

Nodes can be of any orderable type, including structs, but must not be null.
"""
