"""Runnable change jobs over the logged write requests.

Each job reads the tracking tables under ``root``, applies one kind of logged
request, writes the result rows, the new snapshots, the quarantine of refused
requests and any purge list to a fresh run folder, and returns the written
result rows.
"""

from __future__ import annotations

from siteworks.operators import admin, deletes, inserts, replay, updates
from siteworks.plans.jobs import _change

insert_expenses = _change("insert_expenses", inserts.insert_expenses)
insert_revenues = _change("insert_revenues", inserts.insert_revenues)
insert_projects = _change("insert_projects", inserts.insert_projects)
insert_stages = _change("insert_stages", inserts.insert_stages)
insert_contractors = _change("insert_contractors", inserts.insert_contractors)
insert_comments = _change("insert_comments", inserts.insert_comments)
register_users = _change("register_users", inserts.register_users)
assign_contractors = _change("assign_contractors", inserts.assign_contractors)
ingest_photo_uploads = _change("ingest_photo_uploads", inserts.ingest_photo_uploads)

update_projects = _change("update_projects", updates.update_projects)
update_stages = _change("update_stages", updates.update_stages)
update_contractors = _change("update_contractors", updates.update_contractors)
patch_expenses = _change("patch_expenses", updates.patch_expenses)

delete_projects = _change("delete_projects", deletes.delete_projects)
delete_stages = _change("delete_stages", deletes.delete_stages)
delete_contractors = _change("delete_contractors", deletes.delete_contractors)
unassign_contractors = _change("unassign_contractors", deletes.unassign_contractors)
delete_ledger_entries = _change("delete_ledger_entries", deletes.delete_ledger_entries)
delete_comments = _change("delete_comments", deletes.delete_comments)
delete_photos = _change("delete_photos", deletes.delete_photos)
delete_users = _change("delete_users", deletes.delete_users)

approve_users = _change("approve_users", admin.approve_users)
suspend_users = _change("suspend_users", admin.suspend_users)
reactivate_users = _change("reactivate_users", admin.reactivate_users)
change_user_roles = _change("change_user_roles", admin.change_user_roles)
mark_notifications_read = _change("mark_notifications_read", admin.mark_notifications_read)
mark_all_notifications_read = _change("mark_all_notifications_read", admin.mark_all_notifications_read)

replay_request_log = _change("replay_request_log", replay.replay_request_log)
