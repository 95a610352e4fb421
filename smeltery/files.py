"""Small-file operations on any Spark-supported storage: local disk, HDFS or an object store."""

from datetime import datetime, timedelta
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# File system schemes where rename is atomic and fails if the target exists.
EXCLUSIVE_RENAME_SCHEMES = {"hdfs", "webhdfs", "swebhdfs", "abfs", "abfss", "ofs"}
CONDITIONAL_CREATE = "fs.option.create.conditional.overwrite"


class Files:
    """A wrapper around the Hadoop FileSystem API that uses the Spark session's configuration and credentials."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._conf), path

    def qualified(self, location: str) -> str:
        """Return the fully qualified path of ``location``, including its scheme."""
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def size(self, location: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, path = self._resolve(location)
        return fs.getContentSummary(path).getLength()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, excluding those that Spark treats as hidden."""
        fs, path = self._resolve(folder)
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def listing(self, folder: str) -> list[str]:
        """Return a sorted listing of ``folder`` with each entry's name, size and modification time."""
        fs, path = self._resolve(folder)
        entries = fs.listStatus(path)
        return sorted(
            f"{entry.getPath().getName()} {entry.getLen()} {entry.getModificationTime()}"
            for entry in entries
        )

    def subfolders(self, folder: str) -> list[str]:
        """Return the sorted subfolder names, or an empty list if ``folder`` doesn't exist."""
        fs, path = self._resolve(folder)
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def last_write(self, folder: str) -> datetime:
        """Return the latest UTC modification time of any entry in ``folder``. Object stores lack folder timestamps."""
        fs, path = self._resolve(folder)
        entries = list(fs.listStatus(path)) or [fs.getFileStatus(path)]
        return datetime(1970, 1, 1) + timedelta(
            milliseconds=max(entry.getModificationTime() for entry in entries)
        )

    def read_text(self, location: str) -> str:
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, location: str, text: str, *, contested: bool = True) -> None:
        """Create a file atomically. If writers race for the same path, all but one get ``FileExistsError``.

        Raises ``PermissionError`` if the storage cannot guarantee this, unless ``contested`` is false.
        """
        folder, _, name = location.rpartition("/")
        self.make_folder(folder)
        mount_fs, path = self._resolve(folder)
        folder = mount_fs.resolvePath(path).toString()
        fs, target = self._resolve(f"{folder}/{name}")
        scheme = fs.getUri().getScheme()
        temp_path = self._path(f"{folder}/.draft-{uuid4().hex}")
        try:
            if scheme == "file":
                # Use a hard link, because a local rename would overwrite an existing target.
                _write_and_close(fs.create(temp_path, False), text)
                try:
                    self._jvm.java.nio.file.Files.createLink(
                        *(fs.pathToFile(p).toPath() for p in (target, temp_path))
                    )
                finally:
                    fs.delete(temp_path, False)
            elif fs.hasPathCapability(target, CONDITIONAL_CREATE):
                _write_and_close(
                    fs.createFile(target).must(CONDITIONAL_CREATE, True).build(), text
                )
            elif scheme in EXCLUSIVE_RENAME_SCHEMES or not contested:
                _write_and_close(fs.create(temp_path, False), text)
                self.move(temp_path.toString(), target.toString())
            else:
                raise PermissionError(
                    f"{scheme} storage cannot tell writers apart; set single_writer if there is one"
                )
        except Py4JJavaError:
            if fs.exists(target):
                raise FileExistsError(f"{location} exists already") from None
            raise

    def move(self, source: str, target: str) -> None:
        """Rename without overwriting; raises ``FileExistsError`` if the target exists."""
        fs, path = self._resolve(target)
        if fs.exists(path) or not fs.rename(self._path(source), path):
            raise (FileExistsError if fs.exists(path) else OSError)(
                f"cannot move {source} to {target}"
            )

    def make_folder(self, location: str) -> None:
        fs, path = self._resolve(location)
        fs.mkdirs(path)

    def remove_folder(self, location: str) -> None:
        fs, path = self._resolve(location)
        fs.delete(path, True)


def _write_and_close(stream, text: str) -> None:
    try:
        stream.write(text.encode())
    finally:
        stream.close()
