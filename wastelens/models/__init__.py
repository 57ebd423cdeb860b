"""Models trained on the items collected before a cutoff date and applied to the remaining items.

Training uses distinct feature combinations weighted by item count, so each iteration processes
far fewer rows than there are items.
"""
